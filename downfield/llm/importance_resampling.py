"""Drawing documents that look like a target collection, by importance resampling on hashed n-grams.

Features are words, and if wanted pairs of neighbouring words. Each belongs to one of a fixed number of
buckets by its CRC-32. A bucket is worth the logarithm of how much more often the target uses it than the
documents do; a document's weight is the sum over its features. Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement with chances in proportion to the
exponential of their weights.

Natural text repeats a small vocabulary. While counting, each task names the features that are frequent
in its texts and hashes all others straight into its bucket totals, so a rare word costs no row of its own
and the totals stay exact. The features that are frequent overall, a bounded number, are then broadcast
with their CRC states, and pairs with their buckets: weighing looks them up, and computes the
CRC only for the rest. A pair's CRC goes on from the state of its first word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from downfield.llm.staging import materialise, text_or_empty

# A feature is frequent if it makes up more than one in so many of all; there can be no more than that.
FREQUENT = 20_000
# Features counted by name in a task before the rare ones are put into their buckets; bounds memory only.
COUNTED = 500_000
# ASCII letters become small ones, and all other ASCII but digits separates words.
AS_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8: runs of ASCII letters, in lower case, digits and all characters
    beyond ASCII."""
    return text.translate(AS_WORDS).split()


class WordStates(dict):
    """CRC-32 of frequent words; that of any other word is computed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Buckets of frequent pairs of words; any other pair's is computed when asked for."""

    def __init__(self, known: dict, states: WordStates, buckets: int):
        super().__init__(known)
        self.states, self.buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


def count_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """How often the features of all texts occur: feature, bucket, n. Features that are frequent in some task
    have rows of their own there; all others are in the rows without a feature, one for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named, rest, total = Counter(), np.zeros(buckets, np.int64), 0

        def put_away() -> None:
            for feature in [f for f, n in named.items() if n * FREQUENT <= total]:
                rest[crc32(feature) % buckets] += named.pop(feature)

        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                named.update(words)
                total += len(words)
                if longest > 1:
                    named.update(map(b" ".join, zip(words, words[1:])))
                    total += max(len(words) - 1, 0)
                if len(named) > COUNTED:
                    put_away()
        put_away()
        some = np.flatnonzero(rest)
        features = [*named, *[None] * len(some)]
        places = [crc32(f) % buckets for f in named] + some.tolist()
        yield pa.record_batch(
            [pa.array(features, pa.binary()), pa.array(places, pa.int32()), pa.array([*named.values(), *rest[some].tolist()], pa.int64())],
            names=["feature", "bucket", "n"],
        )

    found = texts.select(text_or_empty().cast("binary").alias("text")).mapInArrow(count, "feature binary, bucket int, n long")
    return materialise(found.groupBy("feature", "bucket").agg(F.sum("n").alias("n")), "feature-counts")


def bucket_totals(counts: DataFrame, buckets: int) -> np.ndarray:
    """Occurrences in each bucket; there are only as many rows as buckets."""
    totals = np.zeros(buckets)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight, in thousandths: the logarithm of its share of the
    target over its share of the source, with one occurrence added to every bucket of both."""
    ratio = (target + 1) * (source.sum() + len(source)) / ((source + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, counts: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document; ``counts`` are those of ``docs``."""
    buckets = len(gains)
    total = counts.agg(F.sum("n")).first()[0] or 0
    # At most FREQUENT features can pass.
    frequent = [bytes(r["feature"]) for r in counts.filter(F.col("feature").isNotNull() & (F.col("n") * FREQUENT > total)).select("feature").collect()]
    head = docs.sparkSession.sparkContext.broadcast((frequent, gains))
    schema = StructType([docs.schema["doc_id"], *(StructField(name, LongType()) for name in ("n_words", "n_features", "weight"))])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, gain = head.value
        states = WordStates((f, crc32(f)) for f in features if b" " not in f)
        pairs = PairBuckets({tuple(f.split(b" ")): crc32(f) % buckets for f in features if b" " in f}, states, buckets)
        for batch in batches:
            n_words, n_features, weights = [], [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                n, weight = len(words), 0
                weight += gain[np.fromiter(map(states.__getitem__, words), np.int64, n) % buckets].sum()
                if longest > 1 and n > 1:
                    weight += gain[np.fromiter(map(pairs.__getitem__, zip(words, words[1:])), np.int64, n - 1)].sum()
                n_words.append(n)
                n_features.append(n + (max(n - 1, 0) if longest > 1 else 0))
                weights.append(int(weight))
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, (n_words, n_features, weights), [pa.int64()] * 3)], names=schema.names)

    return docs.select("doc_id", text_or_empty().cast("binary").alias("text")).mapInArrow(apply, schema)


def numbered(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with their ``place`` in the whole ``order``, from 1.

    Rows are dealt into consecutive ranges of the order and sorted there; only the sizes of the ranges are
    brought together, so no task ever sees all rows."""
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of this id number the partition, the lower 33 the row in it.
    dealt = materialise(dealt.withColumn("at", F.monotonically_increasing_id()), "in-order")
    part = F.shiftright("at", 33)
    sizes = dealt.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(W.orderBy("part")) - F.col("rows")
    starts = sizes.select("part", before.alias("before"))
    return dealt.withColumn("part", part).join(F.broadcast(starts), "part").select(
        *rows.columns, (F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).alias("place")
    )


def rank_by_target(
    docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 1, least_words: int = 20, percent: int = 10, seed: int = 2024
) -> DataFrame:
    """Weigh every row of ``docs`` (doc_id, text) by how much its words, and for ``longest`` 2 also its pairs
    of words, are like those of ``target`` (text), and draw ``percent`` of those with at least ``least_words``
    words: doc_id, n_features, weight, score, rank.

    ``score`` is the weight plus noise that depends on ``seed`` and the document's id alone; both are in
    thousandths. ``rank`` is 1 for the highest score drawn, with ties to the smaller doc_id, and null for
    documents not drawn. Null texts count as empty, and have weight 0; a null doc_id counts as an empty one
    in the noise and comes first among ties. Rows with the same doc_id get the same noise. Without a target all
    weights come from the documents' own counts."""
    if longest not in (1, 2):
        raise ValueError("features are single words, or words and pairs of words")
    counts = count_features(docs, longest, buckets)
    gains = bucket_gains(bucket_totals(counts, buckets), bucket_totals(count_features(target, longest, buckets), buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = materialise(
        weigh(docs, counts, gains, longest).select(
            "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("long_enough")
        ),
        "scores",
    )
    drawn = math.floor(percent * scored.filter("long_enough").count() / 100)
    placed = numbered(scored, [F.desc("long_enough"), F.desc("score"), F.asc("doc_id")])
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def draw_like_target(docs: DataFrame, target: DataFrame, **parameters) -> DataFrame:
    """The rows of ``docs`` that ``rank_by_target`` draws, with all their columns. Rows that share a doc_id
    stay together."""
    drawn = rank_by_target(docs, target, **parameters).filter("rank IS NOT NULL").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, docs["doc_id"].eqNullSafe(F.col("drawn_id")), "left_semi")
