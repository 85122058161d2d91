"""Team-game rollup: one offensive stats row per team per game.

Counts are sums of 0/1 flags (so a group whose flag inputs are all null sums to null rather than
0), rates are exact ratios rounded half away from zero to 3 decimals, and ``avg_ppa`` is the exact
mean of the non-null ``ppa`` values rounded to 4. The aggregation is a partial + final hash
aggregate keyed by game, so a heavily played team does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.functions.rounding import exact_mean, round_ratio
from downfield.operators.plays import BIG_PLAY_YARDS, tag_plays
from downfield.schema import GAME_GROUP_COLUMNS, GAME_STATS_COLUMNS


def _flag_sum(name: str) -> F.Column:
    return F.sum(F.col(name).cast("int")).cast("long")


def team_game_totals(tagged: DataFrame) -> DataFrame:
    """Per (gameId, season, week, team, opponent, is_home): play count, yards and flag counts,
    plus the rounded mean ppa. Null group values form their own groups."""
    return tagged.groupBy(*GAME_GROUP_COLUMNS).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.col("yardsGained").cast("long")).alias("total_yards"),
        _flag_sum("is_success").alias("successful_plays"),
        _flag_sum("is_third_down").alias("third_down_attempts"),
        _flag_sum("is_third_down_conversion").alias("third_down_conv"),
        _flag_sum("is_big_play").alias("big_plays"),
        _flag_sum("scoring").alias("scoring_plays"),
        exact_mean("ppa", 4).alias("avg_ppa"),
    )


def game_rates(totals: DataFrame) -> DataFrame:
    """Add the four rounded rates and drop the success count, giving the 17 stats columns."""
    return totals.select(
        *GAME_GROUP_COLUMNS,
        "plays",
        "total_yards",
        round_ratio("total_yards", "plays", 3).alias("yards_per_play"),
        round_ratio("successful_plays", "plays", 3).alias("success_rate"),
        "third_down_attempts",
        "third_down_conv",
        round_ratio("third_down_conv", "third_down_attempts", 3).alias("third_down_pct"),
        "big_plays",
        round_ratio("big_plays", "plays", 3).alias("big_play_pct"),
        "scoring_plays",
        "avg_ppa",
    ).select(*GAME_STATS_COLUMNS)


def team_game_stats(plays: DataFrame, big_play_yards: int = BIG_PLAY_YARDS) -> DataFrame:
    """Clean plays to the team-game stats table (unordered)."""
    return game_rates(team_game_totals(tag_plays(plays, big_play_yards)))


def order_game_stats(stats: DataFrame) -> DataFrame:
    """Total order used when the stats table is written: season, week, team, then gameId."""
    return stats.orderBy(
        F.col("season").asc_nulls_first(),
        F.col("week").asc_nulls_first(),
        F.col("team").asc_nulls_first(),
        F.col("gameId").asc_nulls_first(),
        F.col("opponent").asc_nulls_first(),
        F.col("is_home").asc_nulls_first(),
    )


def filter_game_stats(stats: DataFrame, team: str | None = None, season: int | None = None) -> DataFrame:
    """Optional, ANDed exact-equality filters (team is case-sensitive); ``None`` means no filter.
    Applied before every report, so they narrow league-wide figures too."""
    if team is not None:
        stats = stats.filter(F.col("team") == F.lit(team))
    if season is not None:
        stats = stats.filter(F.col("season") == F.lit(int(season)))
    return stats
