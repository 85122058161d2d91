"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt to blocks. A block keeps, for each dimension, its rows sorted by that component. A
batch of queries walks down all these lists from both ends at the same time and scores every row it
meets for the first time. A row that no list has shown yet can't have a component beyond those just
passed, which bounds its score; a query stops when that bound can't beat its k-th best score. Each
block then gives its k best rows to a final ranking by query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from downfield.llm.staging import materialise

BLOCK_ROWS = 8192
QUERY_BATCH = 256
NEVER = np.iinfo(np.int64).min + 1


def whole_numbers(vector: Column | str, scale: int = 64) -> Column:
    """Components as floor(scale * x); null if the vector is null or has a null, NaN or infinite one."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(v, lambda x: F.floor(x.cast("double") * scale)))


class Block:
    """Rows of one block with their sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0)
        self.largest = int(np.abs(self.vectors).max(initial=0))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id, and the ids and scores of its best ``k`` rows other than its own,
        ties to smaller ids."""
        rows, dims = self.vectors.shape
        # Products of floats are exact, and much faster, as long as sums stay below 2**53.
        exact = self.largest * int(np.abs(queries).max(initial=0)) * dims < 1 << 53
        kind = np.float64 if exact else np.int64
        vectors, wanted = self.vectors.astype(kind), queries.astype(kind)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        going, met, depth = np.arange(len(queries)), np.zeros(rows, bool), 0
        while len(going) and depth < rows:
            further = min(max(2 * depth, k, rows // (4 * dims + 1)), rows)
            reached = np.concatenate((self.lists[depth:further], self.lists[rows - further : rows - depth])).ravel()
            depth = further
            reached = np.unique(reached[~met[reached]])
            met[reached] = True
            scores = (wanted[going] @ vectors[reached].T).astype(np.int64)
            scores[self.ids[reached] == query_ids[going, None]] = NEVER
            enough = max(len(reached) - k, 0)
            least = np.partition(scores, enough, axis=1)[:, enough] if len(reached) else scores.sum(1)
            kth = np.full(len(going), -np.inf)
            for n, q in enumerate(going):
                some = np.flatnonzero((scores[n] >= least[n]) & (scores[n] > NEVER))
                at = np.concatenate((best[q][0], reached[some]))
                score = np.concatenate((best[q][1], scores[n, some]))
                order = np.lexsort((at, -score))[:k]
                best[q] = at[order], score[order]
                if len(order) == k:
                    kth[n] = score[order[-1]]
            if depth < rows:
                low = self.vectors[self.lists[depth], np.arange(dims)].astype(float)
                high = self.vectors[self.lists[rows - depth - 1], np.arange(dims)].astype(float)
                open_queries = queries[going].astype(float)
                bound = np.maximum(open_queries, 0) @ high + np.minimum(open_queries, 0) @ low
                going = going[bound >= kth]  # a tie could still go to a smaller id
        for q, (at, score) in enumerate(best):
            yield int(query_ids[q]), self.ids[at], score


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """List column as a matrix; missing components count as 0."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dims).all():
        return values.reshape(-1, dims)
    matrix = np.zeros((len(lengths), dims), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    matrix[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return matrix


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For every row of ``vectors`` (vec_id, vector of whole numbers) that is a query, the ``k`` rows of
    other ids with the highest inner product, ties to smaller ids: query_id, rank, vec_id, score.

    Rows with a null id or vector take no part. Each row is in one block; the queries go to every block
    and stream through it, so memory holds one block and a few queries whatever their number."""
    usable = materialise(
        vectors.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.coalesce(is_query, F.lit(False)).alias("is_query")),
        "search-vectors",
    )
    rows, dims = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks, dims = max(1, math.ceil(rows / BLOCK_ROWS)), dims or 0
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    dealt = usable.select(block, F.lit(0).alias("turn"), "vec_id", "vector").unionByName(
        usable.filter("is_query").select(
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("turn"), "vec_id", "vector"
        )
    )
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, ready = None, [], None
        for batch in batches:
            key = batch.column("block").to_numpy() * 2 + batch.column("turn").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start == end:
                    continue
                number, turn = divmod(int(key[start]), 2)
                if number != current:
                    current, parts, ready = number, [], None
                ids = batch.column("vec_id").slice(start, end - start).to_numpy()
                values = _matrix(batch.column("vector").slice(start, end - start), dims)
                if turn == 0:
                    parts.append((ids, values))
                    continue
                if ready is None:
                    if not parts:
                        continue
                    ready = Block(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
                for first in range(0, len(ids), QUERY_BATCH):
                    some = slice(first, first + QUERY_BATCH)
                    found = list(ready.search(ids[some], values[some], k))
                    query = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
                    yield pa.record_batch(
                        [pa.array(query), *(pa.array(np.concatenate([f[i] for f in found])) for i in (1, 2))], schema=schema
                    )

    found = (
        dealt.repartition(blocks, "block")
        .sortWithinPartitions("block", "turn")
        .mapInArrow(search, "query_id long, vec_id long, score long")
    )
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
