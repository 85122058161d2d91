"""Builders of small play tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from downfield.schema import SOURCE_COLUMNS

FEED_DDL = (
    "gameId bigint, driveId string, id string, driveNumber int, playNumber int, offense string, "
    "offenseConference string, offenseScore int, defense string, defenseConference string, "
    "defenseScore int, home string, away string, period int, clock struct<minutes:int,seconds:int>, "
    "offenseTimeouts int, defenseTimeouts int, yardline int, yardsToGoal int, down int, distance int, "
    "yardsGained int, scoring boolean, playType string, playText string, ppa double, wallclock string, "
    "year int, week int, team_key string, landed_at timestamp"
)

LANDED = dt.datetime(2024, 9, 2, 12, 0, 0)


def feed_row(**values) -> dict:
    """One raw feed row: every column null unless given; slice defaults to 2024 week 1."""
    row = {c: None for c in SOURCE_COLUMNS}
    row.update({"year": 2024, "week": 1, "team_key": "A", "landed_at": LANDED})
    row.update(values)
    return row


def feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [c.split(" ")[0] for c in FEED_DDL.split(", ")]
    tuples = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(tuples, FEED_DDL)


def play(gid, pid, offense, down, distance, gained, scoring=False, ppa=None, home="A", away="B", **extra):
    """A made-up play of game ``gid`` between teams A (home) and B (away)."""
    defense = away if offense == home else home
    return feed_row(
        gameId=gid, id=str(pid), offense=offense, defense=defense, home=home, away=away,
        down=down, distance=distance, yardsGained=gained, scoring=scoring, ppa=ppa, **extra,
    )
