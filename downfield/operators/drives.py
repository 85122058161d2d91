"""Plays rolled up to drives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.operators.plays import scrimmage_plays, success_flag


def drive_results(plays: DataFrame) -> DataFrame:
    """One row per drive with a scrimmage play: who had the ball and where its first such play began, the
    number of plays, yards and successes, whether any of them scored (for either side), and the type of
    the last. Plays follow their number, those without one last, then their id."""
    place = F.struct(F.col("playNumber").isNull(), "playNumber", "id")
    start = F.struct(
        "season", "week", F.col("offense").alias("team"), F.col("defense").alias("opponent"),
        F.col("period").alias("start_period"), F.col("yardsToGoal").alias("start_yards_to_goal"),
    )
    drives = scrimmage_plays(plays).filter(F.col("driveId").isNotNull()).groupBy("gameId", "driveId").agg(
        F.min_by(start, place).alias("start"),
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.col("yardsGained").cast("long")).alias("yards"),
        F.count_if(success_flag()).alias("successes"),
        F.coalesce(F.bool_or("scoring"), F.lit(False)).alias("scored"),
        F.max_by("playType", place).alias("last_play_type"),
    )
    return drives.select(
        "gameId", "driveId", "start.*", "plays", "yards", "successes", "scored", "last_play_type"
    )
