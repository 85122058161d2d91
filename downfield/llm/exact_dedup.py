"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and sorted by the SHA-256
digest of the text without its white space. A batch of documents is grouped by digest first, so a
text with a million copies crosses the network as one row per task. What remains is compared with
the index by a sort-merge anti-join, for which the index needs no shuffle, and the texts that the
index doesn't hold yet are appended. A batch that stopped half-way can be added again: texts that
reached the index are simply found there.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm.staging import hot_keys, join_on_skewed_key, keep_rows, materialise, text_or_empty

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column | str = "text") -> Column:
    """SHA-256 of the text in UTF-8 after all white space is deleted; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(text_or_empty(text), WHITE_SPACE, "").cast("binary"), 256))


@dataclass
class DigestIndex:
    """The index stored at ``path``; opening a path that has no index yet starts an empty one.

    ``buckets`` is fixed when an index is first written: it must be the same whenever that path is
    opened, and large enough for a bucket of digests to fit a task."""

    spark: SparkSession
    path: str
    buckets: int = 64

    def __post_init__(self) -> None:
        self.table = "digest_index_" + hashlib.sha256(self.path.encode()).hexdigest()[:16]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, keep_row BIGINT, "
            f"copies BIGINT, batch STRING) USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
            f"INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )

    def rows(self) -> DataFrame:
        """One row per known text: its digest, the document that stands for it, and the number of
        copies in the batch that first brought it."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Add the texts of ``docs`` (doc_id, text) and say of every row whether it stays.

        Of equal texts, the row with the most code points stays, then the smallest doc_id; a text
        that an earlier batch brought stays with the document it had then. Returns one row for each
        row of ``docs``, repeated rows included (one of them stays): doc_id, digest, keep_id,
        group_size, kept."""
        batch = uuid.uuid4().hex
        digests = materialise(
            docs.select(
                "doc_id",
                text_digest().alias("digest"),
                F.char_length(text_or_empty()).alias("n_chars"),
                F.monotonically_increasing_id().alias("row"),
            ),
            "digests",
        )
        best = F.struct(F.col("n_chars"), -F.col("doc_id"), -F.col("row"))
        texts = materialise(
            digests.groupBy("digest").agg(
                F.max_by(F.struct("doc_id", "row"), best).alias("keep"), F.count("*").alias("copies")
            ),
            "distinct-texts",
        )
        new = texts.join(self.rows().hint("merge"), "digest", "left_anti")
        new.select(
            "digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.row").alias("keep_row"), "copies",
            F.lit(batch).alias("batch"),
        ).repartition(self.buckets, "digest").write.insertInto(self.table)

        hot = hot_keys(texts, "digest", "copies", digests.count())
        return join_on_skewed_key(digests, self.rows(), "digest", hot).select(
            "doc_id",
            "digest",
            "keep_id",
            F.col("copies").alias("group_size"),
            ((F.col("batch") == batch) & (F.col("row") == F.col("keep_row"))).alias("kept"),
        )


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay after adding them to ``index``, with all their columns."""
    return keep_rows(docs, index.add(docs).withColumnRenamed("digest", "text_key"), text_digest())
