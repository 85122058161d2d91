"""Contiguous shards of nearly equal bytes.

Documents are put in one global order by a hash of their text, which deals them out evenly and puts
equal texts side by side. The order is divided into fixed ranges of hash values; the bytes in each
range give the place where it begins, and a running sum inside each range gives the place of each
document. Cutting the global sum at equal distances makes the shards. Only ids, sizes and hashes are
shuffled, and every sum is over one narrow range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from downfield.llm.staging import materialise, text_or_empty

# The global order is divided into 2 ** RANGE_BITS ranges of hash values.
RANGE_BITS = 12
# Bytes that a document takes in a shard beside its text.
ROW_BYTES = 16
# Equal texts of up to this share of a shard stay together.
GROUP_SHARE = 1 / 20


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to a shard: doc_id, size, text_crc32, shard, slot.

    Sizes of shards differ by about the largest document. Equal texts go to one shard, unless their
    sum is above both the largest document and ``GROUP_SHARE`` of a shard; those are dealt out
    by doc_id. Null texts count as empty. ``slot`` numbers the rows of a shard from 0."""
    rows = materialise(
        docs.select(
            "doc_id",
            (F.octet_length(text_or_empty()) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
            F.xxhash64(text_or_empty()).alias("text_key"),
        ),
        "shard-sizes",
    )
    total, largest = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    limit = max(largest, total / shards * GROUP_SHARE)
    # No more than shards / GROUP_SHARE texts can be above the limit, so they can be broadcast.
    spread = materialise(
        rows.groupBy("text_key").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > limit).select("text_key"),
        "spread-texts",
    ).withColumn("spread", F.lit(True))
    keyed = rows.join(F.broadcast(spread), "text_key", "left").select(
        "doc_id",
        "size",
        "text_crc32",
        F.when(F.col("spread"), F.xxhash64("doc_id", "text_key")).otherwise(F.col("text_key")).alias("key"),
    )
    keyed = keyed.withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS))
    in_order = W.orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = materialise(
        keyed.groupBy("range")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "range",
            F.coalesce(F.sum("bytes").over(in_order), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(in_order), F.lit(0)).alias("rows_before"),
        ),
        "range-starts",
    )
    # Rows with equal keys share the end of their group, and so their shard.
    group_end = F.sum("size").over(W.partitionBy("range").orderBy("key"))
    place = F.row_number().over(W.partitionBy("range").orderBy("key", "doc_id")) - 1
    reached = F.col("bytes_before") + F.col("end") - 1
    placed = materialise(
        keyed.withColumn("end", group_end)
        .withColumn("place", place)
        .join(F.broadcast(starts), "range")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.floor(reached * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("place")).alias("place"),
        ),
        "placed",
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
