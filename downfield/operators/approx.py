"""Approximate aggregates: distinct counts and yardage quantiles from mergeable sketches.

Both use Spark's sketch aggregates (HyperLogLog++ and the Greenwald-Khanna quantile summary),
which combine partial sketches on the map side, so a season or team holding a large share of
the rows costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.operators.plays import has_keys, is_scrimmage

# Relative standard deviation of the HyperLogLog++ estimates: 5% is five standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group's size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_games(feed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per season of the raw feed: exact row count and estimated distinct games and plays."""
    play_key = F.when(has_keys(), F.concat_ws("\u0001", F.col("gameId").cast("string"), F.col("id")))
    return feed.groupBy("year").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct("gameId", rsd).cast("double").alias("games_est"),
        F.approx_count_distinct(play_key, rsd).cast("double").alias("plays_est"),
    )


def approx_yards_gained_quantiles(
    plays: DataFrame, quantiles: tuple[float, ...] = (0.1, 0.5, 0.9), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per offense and season over clean scrimmage plays with a gain: exact play count and the
    approximate 10th, 50th and 90th percentile of yards gained (values taken from the data)."""
    scrim = plays.filter(is_scrimmage() & F.col("yardsGained").isNotNull())
    q = scrim.groupBy(F.col("offense").alias("team"), "season").agg(
        F.count(F.lit(1)).alias("plays"),
        F.percentile_approx("yardsGained", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select(
        "team", "season", "plays", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)]
    )
