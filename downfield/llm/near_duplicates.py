"""Groups of near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Every distinct text gets a signature of MinHash values. Texts that agree in a band of values are
brought together in families, and within a family pairs are compared a few values at a time: after
each step, a pair is dropped if the probability that it reaches the threshold, given the matches so
far, falls below a tolerance. For the pairs that are left the shingles themselves are compared.

Copies of a text are one node throughout, however many they are. A large family is divided into blocks
and compared block by block, so tasks stay small. The comparison counts links and joins texts to
groups where it happens; pairs are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.components import connected_components
from downfield.llm.staging import hot_keys, join_on_skewed_key, keep_rows, materialise, text_or_empty
from downfield.llm.words import WordRows, chunks, hash_words, mixed

SHINGLE_WORDS = 5
# A pair at similarity 0.8 agrees in none of 20 bands of 4 values with a probability of 3 in 100,000.
BANDS, BAND_VALUES = 20, 4
VALUES = BANDS * BAND_VALUES
STEP = 16  # values compared before the next decision
TOLERANCE = 1e-5
BLOCK_TEXTS = 256
ODD = np.random.default_rng(5).integers(1 << 62, size=(VALUES, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed shingles of texts, given the hashes of their words: all shingles in order, and how many
    each text has. A text of fewer words than a shingle has one of all its words."""
    gap = np.zeros(SHINGLE_WORDS - 1, np.uint64)
    laid_out = np.concatenate([part for h in hashes for part in (h, gap)] or [gap])
    value = np.zeros(len(laid_out), np.uint64)
    for place in range(SHINGLE_WORDS):
        value[: len(value) - place] += mixed(laid_out[place:] + np.uint64(place))
    words = np.fromiter(map(len, hashes), np.int64, len(hashes))
    counts = np.where(words > 0, np.maximum(words - SHINGLE_WORDS + 1, 1), 0)
    starts = np.cumsum(words + len(gap)) - words - len(gap)
    at = np.repeat(starts, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mixed(value[at]), counts


def signatures(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash values of texts with at least one shingle, one row each."""
    starts = np.cumsum(counts) - counts
    result = np.empty((len(counts), VALUES), np.uint32)
    for k, (factor, shift) in enumerate(ODD):
        result[:, k] = np.minimum.reduceat(((values * factor + shift) >> np.uint64(32)).astype(np.uint32), starts)
    return result


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After so many compared values, the fewest matches at which a pair may still reach ``threshold``.
    With every similarity equally likely beforehand, the probability of reaching it after m matches of
    n is that of at most m successes in n + 1 draws with that chance."""
    result = {}
    for n in range(STEP, VALUES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        result[n] = m
    return result


def _similar_pairs(marks: np.ndarray, sets: list[np.ndarray], side: np.ndarray, threshold: float, least: dict[int, int]) -> np.ndarray:
    """Pairs of rows (a, b) that reach ``threshold``, a before b. If ``side`` has two values, only pairs
    across."""
    pairs = []
    two_sides = len(np.unique(side)) > 1
    for a in range(len(marks) - 1):
        others = np.arange(a + 1, len(marks))
        if two_sides:
            others = others[side[others] != side[a]]
        matches = np.zeros(len(others), np.int64)
        for done, needed in least.items():
            part = slice(done - STEP, done)
            matches += (marks[others, part] == marks[a, part]).sum(1)
            others, matches = others[matches >= needed], matches[matches >= needed]
        pairs.append(np.column_stack((np.full(len(others), a), others)))
    pairs = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
    if not len(pairs):
        return pairs
    # Shingles that several of the texts have, as columns of a matrix of zeros and ones.
    rows, at = np.unique(pairs, return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), [len(sets[r]) for r in rows])
    column, times = np.unique(np.concatenate([sets[r] for r in rows]), return_inverse=True, return_counts=True)[1:]
    shared = times > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    common = np.zeros((len(rows), len(rows)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        some = (column >= first) & (column < first + 4096)
        matrix = np.zeros((len(rows), 4096), np.float32)
        matrix[owner[some], column[some] - first] = 1
        common += matrix @ matrix.T
    a, b = at.reshape(pairs.shape).T
    both = common[a, b].astype(float)
    sizes = np.array([len(sets[r]) for r in rows])
    return pairs[both >= threshold * (sizes[a] + sizes[b] - both) - 1e-9]


def _groups(size: int, pairs: np.ndarray) -> np.ndarray:
    """The first row that each row is connected with by ``pairs``."""
    top = np.arange(size)
    while True:
        new = top.copy()
        np.minimum.at(new, pairs[:, 0], top[pairs[:, 1]])
        np.minimum.at(new, pairs[:, 1], top[pairs[:, 0]])
        new = new[new]
        if (new == top).all():
            return top
        top = new


def text_node() -> Column:
    """What stands for a distinct text in the graph: its MD5 digest; null counts as empty."""
    return F.unhex(F.md5(text_or_empty().cast("binary")))


def find_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The near-duplicate class of every row of ``docs`` (doc_id, text): doc_id, class_id, n_links,
    copies, kept, text_key (the text's MD5 digest).

    Two texts are linked if their sets of five-word shingles have a Jaccard similarity of at least
    ``threshold``; a class is what links and copies connect. ``class_id`` is the smallest doc_id in it,
    ``n_links`` the number of different texts linked to this one, ``copies`` the number of rows with this
    very text. One row of a class is kept, one with its smallest doc_id. Texts without words, null
    included, are linked to nothing but are copies of each other if equal. Words are runs of anything
    but ASCII white space, and case counts."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("row", pa.int64()), ("node", pa.binary()), ("marks", pa.binary()), ("bands", pa.list_(pa.int64()))]
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordRows(hash_words)
        for batch in batches:
            at = 0
            for chunk in chunks(map(str, batch.column("text"))):
                words = [text.encode().split() for text in chunk]
                known.learn(words)
                values, counts = shingles([known.of(w) if w else np.zeros(0, np.uint64) for w in words])
                some = np.flatnonzero(counts)
                marks = signatures(values, counts[some]) if len(some) else np.zeros((0, VALUES), np.uint32)
                parts = marks.reshape(-1, BANDS, BAND_VALUES).astype(np.uint64)
                bands = np.zeros((len(some), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_VALUES):
                    bands = mixed(bands * np.uint64(31) + parts[:, :, k])
                of_mark, of_bands = [None] * len(chunk), [None] * len(chunk)
                for n, row in enumerate(some.tolist()):
                    of_mark[row], of_bands[row] = marks[n].tobytes(), bands[n].view(np.int64)
                columns = [batch.column(name).slice(at, len(chunk)) for name in ("doc_id", "row", "node")]
                yield pa.record_batch([*columns, pa.array(of_mark, pa.binary()), pa.array(of_bands, schema.types[4])], schema=schema)
                at += len(chunk)

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        text_node().alias("node"),
        text_or_empty().alias("text"),
    )
    signed = materialise(rows.mapInArrow(sign, "doc_id long, row long, node binary, marks binary, bands array<long>"), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    texts = materialise(
        signed.groupBy("node").agg(
            first.alias("first"), F.count("*").alias("copies"), F.first("marks").alias("marks"), F.first("bands").alias("bands")
        ),
        "distinct-texts",
    )
    # Each text is linked to the first one in every band that it shares with others.
    banded = texts.select("node", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    met = banded.join(leaders, "band").filter("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    families = materialise(connected_components(met), "families")

    compared = materialise(_compare(docs, texts, families, threshold), "compared-texts")
    links = compared.groupBy("node").agg(F.sum("links").alias("n_links"))
    joined = connected_components(compared.select(F.col("node").alias("a"), F.col("top").alias("b")))
    classes = materialise(
        texts.select("node", "first", "copies").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")),
        "classes",
    )
    kept = classes.groupBy("component").agg(F.min("first").alias("kept"))
    by_text = materialise(
        classes.join(kept, "component").join(links, "node", "left").select("node", "kept", "copies", F.coalesce("n_links", F.lit(0)).alias("n_links")),
        "text-classes",
    )
    hot = hot_keys(by_text, "node", "copies", signed.count())
    return join_on_skewed_key(signed.select("doc_id", "row", "node"), by_text, "node", hot).select(
        "doc_id",
        F.col("kept.doc_id").alias("class_id"),
        "n_links",
        "copies",
        (F.col("row") == F.col("kept.row")).alias("kept"),
        F.col("node").alias("text_key"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of every class of near-duplicates in ``docs``, with all its columns."""
    return keep_rows(docs, find_near_duplicates(docs, threshold), text_node())


def _distinct_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the sorted distinct shingles of their ``text``, 8 bytes each, in its place."""
    known = WordRows(hash_words)
    for batch in batches:
        at, others = 0, [name for name in batch.schema.names if name != "text"]
        for chunk in chunks(map(str, batch.column("text"))):
            words = [text.encode().split() for text in chunk]
            known.learn(words)
            values, counts = shingles([known.of(w) if w else np.zeros(0, np.uint64) for w in words])
            sets = [np.unique(part).tobytes() for part in np.split(values, np.cumsum(counts)[:-1])]
            yield pa.record_batch([*(batch.column(n).slice(at, len(chunk)) for n in others), pa.array(sets, pa.binary())], [*others, "shingles"])
            at += len(chunk)


def _compare(docs: DataFrame, texts: DataFrame, families: DataFrame, threshold: float) -> DataFrame:
    """Compare the texts of each family: node, links (other texts that it is linked to) and top, a text
    that stands for those it is connected with. A text comes once for each pair of blocks that it is in."""
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS)
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    members = (
        families.join(sizes, "component")
        .join(texts.select("node", "marks", F.coalesce("first.doc_id", F.lit(-1)).alias("id")), "node")
        .withColumn("own", F.pmod(F.xxhash64("node"), blocks))
        .select("node", "id", "marks", "component", "own", blocks.alias("blocks"))
    )
    own_text = docs.select(
        text_node().alias("node"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
        F.col("text"),
    )
    # Members grow with the documents, so they are never broadcast, however few they are.
    told = own_text.join(members.hint("merge"), ["id", "node"]).select("node", "marks", "component", "own", "blocks", "text")
    # A text of a large family goes to many tasks, so its shingles are worked out before.
    dealt = (
        told.mapInArrow(_distinct_shingles, "node binary, marks binary, component binary, own long, blocks long, shingles binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
            F.when(F.col("own") == F.col("other"), 0).otherwise(F.when(F.col("own") < F.col("other"), 1).otherwise(2)).alias("side"),
            "node",
            "marks",
            "shingles",
        )
    )
    least = least_matches(threshold)
    schema = pa.schema([("node", pa.binary()), ("links", pa.int64()), ("top", pa.binary())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, group = None, {}

        def finish() -> Iterator[pa.RecordBatch]:
            nodes = sorted(group)
            if len(nodes) > 1:
                marks = np.stack([np.frombuffer(group[n][1], np.uint32) for n in nodes])
                side = np.array([group[n][0] for n in nodes])
                pairs = _similar_pairs(marks, [group[n][2] for n in nodes], side, threshold, least)
                top, links = _groups(len(nodes), pairs), np.bincount(pairs.ravel(), minlength=len(nodes))
                some = np.flatnonzero(links).tolist()
                yield pa.record_batch(
                    [pa.array([nodes[i] for i in some], pa.binary()), pa.array(links[some]), pa.array([nodes[top[i]] for i in some], pa.binary())],
                    schema=schema,
                )

        for batch in batches:
            for number, side, node, marks, own in zip(*(batch.column(n).to_pylist() for n in ("task", "side", "node", "marks", "shingles")), strict=True):
                if number != task:
                    yield from finish()
                    task, group = number, {}
                if node not in group:  # repeated rows
                    group[node] = side, marks, np.frombuffer(own, np.uint64)
        yield from finish()

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "node binary, links long, top binary")
