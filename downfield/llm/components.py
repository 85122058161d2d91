"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm.staging import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b) the smallest node that it is connected with: node, component.

    In turn, every node links its larger neighbours to the smallest one, and then itself and its smaller
    neighbours. Links only ever move towards smaller nodes, so they end as one star for each component,
    usually after a few rounds. Each round writes its links to the shared folder."""
    links = materialise(_down(edges).filter("a != b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = materialise(large.filter("a != b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialise(small.unionByName(least.select("a", F.col("least").alias("b"))).filter("a != b").distinct(), "links")
        # The sum of hashes is the same only if the links are.
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
    tops = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        tops.select("node", F.col("node").alias("component"))
    )


def _down(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
