"""Table schemas: the raw play fields, the clean plays table and the team-game stats table.

A play as delivered by the play-by-play source has 27 fields. The raw store adds the slice
coordinates (``year``, ``week``, ``team_key``) and the landing time; the clean plays table
replaces them with the ``season`` and ``week`` partition keys and types ``wallclock`` as an
instant.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CLOCK_TYPE = StructType(
    [
        StructField("minutes", IntegerType()),
        StructField("seconds", IntegerType()),
    ]
)

# The 27 source fields of one play, in source order, with their Spark types.
SOURCE_FIELDS: list[tuple[str, object]] = [
    ("gameId", LongType()),
    ("driveId", StringType()),
    ("id", StringType()),
    ("driveNumber", IntegerType()),
    ("playNumber", IntegerType()),
    ("offense", StringType()),
    ("offenseConference", StringType()),
    ("offenseScore", IntegerType()),
    ("defense", StringType()),
    ("defenseConference", StringType()),
    ("defenseScore", IntegerType()),
    ("home", StringType()),
    ("away", StringType()),
    ("period", IntegerType()),
    ("clock", CLOCK_TYPE),
    ("offenseTimeouts", IntegerType()),
    ("defenseTimeouts", IntegerType()),
    ("yardline", IntegerType()),
    ("yardsToGoal", IntegerType()),
    ("down", IntegerType()),
    ("distance", IntegerType()),
    ("yardsGained", IntegerType()),
    ("scoring", BooleanType()),
    ("playType", StringType()),
    ("playText", StringType()),
    ("ppa", DoubleType()),
    ("wallclock", StringType()),
]

SOURCE_COLUMNS: list[str] = [name for name, _ in SOURCE_FIELDS]

# Fields a play cannot be identified without.
KEY_COLUMNS: list[str] = ["gameId", "id"]

# Raw play as read from a slice file: the source fields plus the slice's path values.
RAW_PLAY_SCHEMA = StructType([StructField(n, t) for n, t in SOURCE_FIELDS])

RAW_WITH_PATH_COLUMNS: list[str] = SOURCE_COLUMNS + ["year", "week"]

# Clean plays: wallclock is parsed to an instant, and the slice's year becomes the season.
PLAYS_FIELDS: list[tuple[str, object]] = [
    (n, TimestampType() if n == "wallclock" else t) for n, t in SOURCE_FIELDS
] + [("season", IntegerType()), ("week", IntegerType())]

PLAYS_COLUMNS: list[str] = [name for name, _ in PLAYS_FIELDS]

PLAYS_SCHEMA = StructType([StructField(n, t) for n, t in PLAYS_FIELDS])

PARTITION_COLUMNS: list[str] = ["season", "week"]

# Grouping keys of one offensive team-game row.
GAME_GROUP_COLUMNS: list[str] = ["gameId", "season", "week", "team", "opponent", "is_home"]

GAME_STATS_FIELDS: list[tuple[str, object]] = [
    ("gameId", LongType()),
    ("season", IntegerType()),
    ("week", IntegerType()),
    ("team", StringType()),
    ("opponent", StringType()),
    ("is_home", BooleanType()),
    ("plays", LongType()),
    ("total_yards", LongType()),
    ("yards_per_play", DoubleType()),
    ("success_rate", DoubleType()),
    ("third_down_attempts", LongType()),
    ("third_down_conv", LongType()),
    ("third_down_pct", DoubleType()),
    ("big_plays", LongType()),
    ("big_play_pct", DoubleType()),
    ("scoring_plays", LongType()),
    ("avg_ppa", DoubleType()),
]

GAME_STATS_COLUMNS: list[str] = [name for name, _ in GAME_STATS_FIELDS]

GAME_STATS_SCHEMA = StructType([StructField(n, t) for n, t in GAME_STATS_FIELDS])

TAGGED_COLUMNS: list[str] = [
    "gameId",
    "id",
    "season",
    "week",
    "team",
    "opponent",
    "is_home",
    "yardsGained",
    "ppa",
    "scoring",
    "down",
    "distance",
    "is_success",
    "is_third_down",
    "is_third_down_conversion",
    "is_big_play",
]


def expected_feed_types() -> list[tuple[str, str]]:
    """(column, Spark SQL type name) the raw feed must have: 27 source fields, then year and week."""
    out = [(n, t.simpleString()) for n, t in SOURCE_FIELDS]
    return out + [("year", "int"), ("week", "int")]

# The raw feed as landed: source fields, the slice's path values, and when the slice landed.
FEED_SCHEMA = StructType(
    [StructField(n, t) for n, t in SOURCE_FIELDS]
    + [
        StructField("year", IntegerType()),
        StructField("week", IntegerType()),
        StructField("team_key", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

FETCH_LOG_SCHEMA = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("year", IntegerType()),
        StructField("week", IntegerType()),
        StructField("team", StringType()),
        StructField("attempt", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("n_plays", IntegerType()),
        StructField("attempted_at", TimestampType()),
        StructField("message", StringType()),
    ]
)
