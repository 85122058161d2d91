"""Groups of near copies by b-bit MinHash on pairs of neighbouring words.

Every text gets a set of shingles and the minima of many hash functions over it. Groups of minima make
bands: texts that agree in a band are candidates. Of each minimum only two bits are kept, packed
into a few whole numbers. Two texts' signatures are compared by counting bits, and the count is
corrected for minima that agree in these bits by chance; pairs that are clearly less similar than wanted
go, and the others are confirmed on their full sets.

Only which texts hang together is wanted, so a crowded band is not compared pair by pair:

1. Each text is checked against the few leaders of its bands that look most like it. This joins
   nearly all texts of a large family, with work in proportion to its size.
2. What is left are bands whose texts still belong to different groups. There, texts outside the largest group are
   compared with all others of other groups, in blocks of bounded size. No pair that shares a band and may be
   similar enough is skipped, unless its texts are already in one group.

Texts with equal sets are one node throughout, however many copies there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from downfield.llm.components import connected_components
from downfield.llm.staging import hot_keys, join_on_skewed_key, materialise, text_or_empty
from downfield.llm.words import WordRows, chunks, hash_words, mixed

VALUES = 96
BITS = 2
PER_LONG = 64 // BITS
# Each band takes 5 of the minima, in several shufflings of them all. Texts with a similarity of 0.8 agree in a band
# with a probability of 0.33, and in none of them with one of about 1 in 100,000; at 0.1 a band agrees once in 100,000.
BAND_VALUES, BANDS = 5, 38
_DRAW = np.random.default_rng(12)
FACTORS = _DRAW.integers(1 << 31, size=VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _DRAW.integers(1 << 32, size=VALUES, dtype=np.uint32)
MEMBERS = np.concatenate([_DRAW.permutation(VALUES)[: VALUES // BAND_VALUES * BAND_VALUES].reshape(-1, BAND_VALUES) for _ in range(2)])[:BANDS]
# A pair that is as similar as wanted is lost by its signatures with at most this probability.
TOLERANCE = 1e-6
# Leaders that each text is checked against.
CHECKED = 3
# Texts on each side of a task that compares those of one band.
BLOCK = 512
LOW_BITS = 0x5555555555555555


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The sorted hashes of a text's distinct pairs of neighbouring words, from the hashes of its words. A
    single word is a shingle of its own."""
    if len(words) == 1:
        return mixed(words + np.uint64(1))
    return np.unique(mixed(mixed(words[:-1]) * np.uint64(3) + words[1:]))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each hash function over each set; no set is empty."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(sizes) - sizes
    return np.column_stack([np.minimum.reduceat(values * factor + shift, starts) for factor, shift in zip(FACTORS, SHIFTS, strict=True)])


def packed(marks: np.ndarray) -> np.ndarray:
    """The lowest bits of the minima, ``PER_LONG`` of them in each 64-bit number."""
    low = (marks & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(marks), -1, PER_LONG)
    return (low << (np.arange(PER_LONG, dtype=np.uint64) * np.uint64(BITS))).sum(2, dtype=np.uint64)


def band_keys(marks: np.ndarray) -> np.ndarray:
    """One key for each band, made of its whole minima."""
    keys = np.zeros((len(marks), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_VALUES):
        keys = mixed(keys * np.uint64(31) + marks[:, MEMBERS[:, k]])
    return keys


def least_agreeing(percent: int) -> int:
    """The fewest minima whose bits agree in a pair of texts that are ``percent`` similar, but for a probability of
    ``TOLERANCE``. Different minima agree in their lowest bits by chance, once in 2 ** BITS."""
    agree = percent / 100 + (1 - percent / 100) / 2**BITS
    fewer = 0.0
    for n in range(VALUES + 1):
        fewer += math.comb(VALUES, n) * agree**n * (1 - agree) ** (VALUES - n)
        if fewer > TOLERANCE:
            return n
    return VALUES


def agreeing(one: Column, other: Column) -> Column:
    """How many minima agree in their kept bits, for two packed signatures."""
    differing = F.lit(0)
    for k in range(VALUES // PER_LONG):
        bits = F.get(one, F.lit(k)).bitwiseXOR(F.get(other, F.lit(k)))
        differing += F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(LOW_BITS)))
    return F.lit(VALUES) - differing


def _with_shingles(docs: DataFrame, extra: list[StructField], of_sets) -> DataFrame:
    """doc_id, node (a digest of the text's shingle set; null without words) and what ``of_sets`` makes of all
    sets that aren't empty, for every row of ``docs``."""
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("node binary, n_shingles long"), *extra])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordRows(hash_words)
        for batch in batches:
            at = 0
            for chunk in chunks(map(str, batch.column("text"))):
                words = [text.encode().lower().split() for text in chunk]
                known.learn(words)
                sets = [shingle_set(known.of(w)) if w else None for w in words]
                some = [s for s in sets if s is not None]
                made = [iter(column) for column in of_sets(some)] if some else []
                rows = [(blake2b(s, digest_size=16).digest(), len(s), *map(next, made)) if s is not None else (None, 0, *[None] * len(extra)) for s in sets]
                types = [pa.binary(), pa.int64(), *[pa.list_(pa.int64())] * len(extra)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.record_batch([batch.column("doc_id").slice(at, len(chunk)), *columns], names=schema.names)
                at += len(chunk)

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(convert, schema)


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, node, n_shingles, signature and bands of every row."""

    def sign(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        marks = minima(sets)
        return packed(marks).view(np.int64), band_keys(marks).view(np.int64)

    return _with_shingles(docs, list(StructType.fromDDL("signature array<long>, bands array<long>")), sign)


def find_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The group of near copies of every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Texts are linked if ``100 * shared >= percent * all`` holds for their sets of two-word shingles; links
    and equal sets make groups. Words are runs of anything but ASCII white space, with A-Z in lower case.
    ``component_id`` is the smallest doc_id of the group, and the row that has it is kept. Texts without
    words, null included, are linked with nothing, not even each other. Rows that share a doc_id are kept or
    dropped by it alike. A null doc_id counts only in a group that has no other; it is kept there."""
    signed = materialise(_signed(docs), "signed-texts")
    nodes = materialise(
        signed.filter("node IS NOT NULL").groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("signature").alias("signature"), F.first("bands").alias("bands")
        ),
        "shingle-sets",
    )
    shared = _shared_bands(nodes, least_agreeing(percent))
    sets = _full_sets(docs, nodes, shared)
    near = connected_components(_links_to_leaders(shared, sets, percent))
    grouped = materialise(
        shared.select("node").distinct().join(near, "node", "left").select("node", F.coalesce("component", "node").alias("group")), "groups"
    )
    between = materialise(_links_between_groups(shared, grouped, sets, percent), "links-between-groups")
    final = connected_components(between).select(F.col("node").alias("group"), "component")
    components = grouped.join(final, "group", "left").select("node", F.coalesce("component", "group").alias("component"))
    of_nodes = materialise(
        nodes.select("node", "first_id", "copies").join(components, "node", "left").withColumn("component", F.coalesce("component", "node")),
        "components",
    )
    smallest = of_nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = materialise(of_nodes.join(smallest, "component").select("node", "copies", "component_id"), "component-ids")
    hot = hot_keys(by_node, "node", "copies", signed.count())
    found = join_on_skewed_key(signed.select("doc_id", "n_shingles", "node"), by_node.drop("copies"), "node", hot)
    component_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _shared_bands(nodes: DataFrame, least: int) -> DataFrame:
    """The bands that several nodes have, with all their nodes: band, node, leaders. Leaders are the first and
    the last node of the band, as far as at least ``least`` minima agree, with the number that do."""
    banded = nodes.select("node", "signature", F.explode("bands").alias("band"))
    # Nodes are digests, so the first of several bands of one family is often the same text.
    side = F.struct("node", "signature")
    ends = banded.groupBy("band").agg(F.min(side).alias("low"), F.max(side).alias("high")).filter("low.node != high.node")
    looked_at = F.array(*[F.struct(agreeing(F.col("signature"), F.col(f"{end}.signature")).alias("agreeing"), F.col(f"{end}.node").alias("leader")) for end in ("low", "high")])
    return materialise(
        banded.join(ends, "band").select(
            "band", "node", F.filter(looked_at, lambda x: (x["leader"] != F.col("node")) & (x["agreeing"] >= least)).alias("leaders")
        ),
        "shared-bands",
    )


def _full_sets(docs: DataFrame, nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """The full shingle sets of all nodes that share a band with another: node, shingles, signature."""
    # These tables grow with the documents, so they are never broadcast, however small they are.
    wanted = nodes.join(shared.select("node").distinct().hint("merge"), "node", "left_semi").select("node", "signature", "first_id")
    ids = wanted.select(F.col("first_id").alias("id")).distinct().hint("merge")
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    made = _with_shingles(texts, list(StructType.fromDDL("shingles array<long>")), lambda sets: ([s.view(np.int64) for s in sets],))
    one_each = made.select("node", "shingles").groupBy("node").agg(F.first("shingles").alias("shingles"))
    return materialise(wanted.select("node", "signature").join(one_each, "node"), "full-sets")


def _links_to_leaders(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) between nodes and those leaders of their bands that look most like them."""
    best = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("leaders"))), asc=False), 1, CHECKED)
    pairs = shared.filter(F.size("leaders") > 0).groupBy("node").agg(best.alias("best")).select("node", F.explode("best.leader").alias("leader"))
    both = pairs.join(sets.select("node", "shingles"), "node").join(
        sets.select(F.col("node").alias("leader"), F.col("shingles").alias("others")), "leader"
    )
    common = F.size(F.array_intersect("shingles", "others"))
    similar = common * 100 >= (F.size("shingles") + F.size("others") - common) * percent
    return both.filter(similar).select(F.col("node").alias("a"), F.col("leader").alias("b"))


def _links_between_groups(shared: DataFrame, grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) between groups that share a band, enough to connect all that are linked there."""
    members = materialise(shared.select("band", "node").join(grouped, "node"), "band-groups")
    of_groups = members.groupBy("band", "group").agg(F.count("*").alias("n"))
    sizes = of_groups.groupBy("band").agg(F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("groups"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    outside = F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int")
    unsettled = sizes.filter("groups > 1").select("band", F.col("main.group").alias("main"), blocks.alias("blocks"), outside.alias("outside"))
    place = members.join(unsettled, "band").withColumn("hash", F.xxhash64("node"))
    own, asking = F.pmod("hash", F.col("blocks")), F.pmod("hash", F.col("outside"))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    asked = place.select("band", "node", "group", own.alias("block"), every("outside").alias("part"), F.lit(False).alias("asks"))
    asks = place.filter(F.col("group") != F.col("main")).select(
        "band", "node", "group", every("blocks").alias("block"), asking.alias("part"), F.lit(True).alias("asks")
    )
    task = F.xxhash64("band", "block", "part").alias("task")
    dealt = asked.unionByName(asks).select(task, "asks", "node", "group").join(sets, "node")
    least = least_agreeing(percent)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(_values, (batch.column(name) for name in names)), strict=True))
        for _, block in groupby(rows, lambda row: row[0]):
            found = _linked_groups(list(block), least, percent)
            yield pa.record_batch([pa.array([pair[k] for pair in found], pa.binary()) for k in (0, 1)], names=["a", "b"])

    names = ["task", "asks", "group", "signature", "shingles"]
    return dealt.select(*names).repartition("task").sortWithinPartitions("task").mapInArrow(link, "a binary, b binary")


def _values(column: pa.Array) -> list | Iterator[np.ndarray]:
    """Python values of a column; lists of numbers become arrays."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    numbers, ends = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
    return (numbers[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))


def _linked_groups(rows: list[tuple], least: int, percent: int) -> list[tuple[bytes, bytes]]:
    """Links between the groups of one block: rows that ask are compared with all others of other groups."""
    asked = [row for row in rows if not row[1]]
    if not asked:
        return []
    marks, sets = np.stack([row[3] for row in asked]), [row[4] for row in asked]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    names, labels = np.unique(np.array([row[2] for row in rows], object), return_inverse=True)
    of_asked = labels[[i for i, row in enumerate(rows) if not row[1]]]
    links = []
    for label, (_, asks, _, signature, own) in zip(labels, rows, strict=True):
        if not asks:
            continue
        bits = marks ^ signature
        agree = VALUES - np.bitwise_count((bits | (bits >> np.uint64(1))) & np.uint64(LOW_BITS)).sum(1, dtype=np.int64)
        likely = np.flatnonzero((agree >= least) & (of_asked != label))
        if not len(likely):
            continue
        others = np.concatenate([sets[i] for i in likely])
        shared = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
        common = np.add.reduceat(shared, np.cumsum(sizes[likely]) - sizes[likely], dtype=np.int64)
        similar = likely[common * 100 >= (sizes[likely] + len(own) - common) * percent]
        links += [(names[label], names[other]) for other in set(of_asked[similar].tolist())]
    return list(dict.fromkeys(links))
