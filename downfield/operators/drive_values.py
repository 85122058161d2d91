"""What a situation is worth: the points that a drive brings on average from a down, distance and place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

STATE = ["down", "distance_band", "zone"]


def _points() -> Column:
    """Points for the offense of a play that scored: a touchdown on a return counts for the other side."""
    kind = F.coalesce(F.col("playType"), F.lit(""))
    touchdown = F.when(kind.contains("Return"), -6).otherwise(6)
    return F.when(kind == "Field Goal Good", 3).when(kind.endswith("Touchdown"), touchdown).otherwise(0)


def drive_steps(plays: DataFrame) -> DataFrame:
    """Every play of a drive from a usual situation, as a step of the drive: its state (down, distance_band,
    zone), and either the state of the drive's next such play in ``following`` or the points with which the
    drive ends.

    Bands are ``short`` (up to 3 yards), ``medium`` (4 to 7) and ``long``; a zone is ten yards, 1 next to the
    goal. A drive ends at a play that scores, even if others follow, and those begin anew."""
    usual = plays.filter("driveId IS NOT NULL AND down BETWEEN 1 AND 4 AND distance >= 1 AND yardsToGoal BETWEEN 1 AND 99")
    band = F.when(F.col("distance") <= 3, "short").when(F.col("distance") <= 7, "medium").otherwise("long")
    order = W.partitionBy("gameId", "driveId").orderBy(F.col("playNumber").asc_nulls_last(), "id")
    scored = F.coalesce(F.col("scoring"), F.lit(False))
    states = usual.withColumns({"distance_band": band, "zone": F.ceil(F.col("yardsToGoal") / 10).cast("int"), "scored": scored})
    following = F.when(~F.col("scored"), F.lead(F.struct(*STATE)).over(order))
    return states.select(*STATE, following.alias("following"), F.when(F.col("scored"), _points()).otherwise(0).alias("points"))


def drive_state_values(plays: DataFrame) -> DataFrame:
    """Expected points of every situation that occurs in the clean ``plays``: down, distance_band, zone, plays,
    expected_points.

    A situation is worth the mean, over its plays, of the points where the drive ends there, and of what the next
    situation is worth where it goes on. There are at most 120 situations, so after Spark has counted the steps
    between them, these equations are solved at once."""
    steps = drive_steps(plays).groupBy(*STATE, "following").agg(F.count("*").alias("plays"), F.sum("points").alias("points"))
    counted = steps.collect()  # at most 120 x 121 rows
    states = sorted({tuple(row[name] for name in STATE) for row in counted})
    place = {state: n for n, state in enumerate(states)}
    number, points, onward = np.zeros(len(states)), np.zeros(len(states)), np.zeros((len(states), len(states)))
    for row in counted:
        at = place[tuple(row[name] for name in STATE)]
        number[at] += row["plays"]
        points[at] += row["points"]
        if row["following"] is not None:
            onward[at, place[tuple(row["following"])]] += row["plays"]
    values = np.linalg.solve(np.diag(number) - onward, points)
    rows = [(*state, int(n), float(value)) for state, n, value in zip(states, number, values, strict=True)]
    return plays.sparkSession.createDataFrame(rows, "down int, distance_band string, zone int, plays long, expected_points double")
