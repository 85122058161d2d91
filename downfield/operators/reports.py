"""Reports over the team-game stats table.

Every mean is an unweighted, null-skipping mean over team-game rows of the stored, already
rounded per-game values, taken as exact decimals and rounded half away from zero (see
``functions.rounding``). Each report takes the stats table after ``filter_game_stats``, so the
optional team and season filters narrow every report. All are partial + final hash aggregates
over a table with one row per team-game; the two top-k reports plan as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.functions.rounding import mean_of_rounded, round_ratio, scaled_sum, scaled_units

# Stored scale of each rounded per-game value.
STORED_SCALE = {
    "yards_per_play": 3,
    "success_rate": 3,
    "third_down_pct": 3,
    "big_play_pct": 3,
    "avg_ppa": 4,
}


def _mean(col: str, out_scale: int) -> Column:
    return mean_of_rounded(col, STORED_SCALE[col], out_scale)


def _four_means(prefix_names: tuple[str, str, str, str]) -> list[Column]:
    ypp, success, third, ppa = prefix_names
    return [
        _mean("yards_per_play", 2).alias(ypp),
        _mean("success_rate", 3).alias(success),
        _mean("third_down_pct", 3).alias(third),
        _mean("avg_ppa", 4).alias(ppa),
    ]


TEAM_MEANS = ("avg_ypp", "avg_success_rate", "avg_3rd_pct", "avg_ppa")
LEAGUE_MEANS = ("league_avg_ypp", "league_success_rate", "league_3rd_pct", "league_avg_ppa")


def _sum_long(col: str) -> Column:
    return F.sum(F.col(col)).cast("long")


def team_season_offense(stats: DataFrame) -> DataFrame:
    """Per team and season: mean yards per play, success rate, third-down rate and ppa, and the
    number of games; every group, ordered by season then mean yards per play descending."""
    return (
        stats.groupBy("team", "season")
        .agg(*_four_means(TEAM_MEANS), F.count(F.lit(1)).alias("games"))
        .orderBy(
            F.col("season").asc_nulls_first(),
            F.col("avg_ypp").desc_nulls_last(),
            F.col("team").asc_nulls_first(),
        )
    )


def season_trends(stats: DataFrame) -> DataFrame:
    """League-wide means per season over every team-game row (opponents outside the requested
    teams included), with the season's total scrimmage plays."""
    return (
        stats.groupBy("season")
        .agg(*_four_means(LEAGUE_MEANS), _sum_long("plays").alias("total_plays"))
        .orderBy(F.col("season").asc_nulls_first())
    )


def top_games(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` team-games with the highest yards per play, with no minimum play count; ties
    broken by gameId then team so the set and order are unique."""
    return stats.orderBy(
        F.col("yards_per_play").desc_nulls_last(),
        F.col("gameId").asc_nulls_first(),
        F.col("team").asc_nulls_first(),
        F.col("opponent").asc_nulls_first(),
        F.col("is_home").asc_nulls_first(),
    ).limit(k).select(
        "gameId", "team", "opponent", "season", "week", "yards_per_play", "total_yards", "plays", "avg_ppa"
    )


def third_down_by_team(stats: DataFrame) -> DataFrame:
    """Per team over all seasons, games with a third-down attempt only: the mean of per-game
    conversion rates (not the pooled ratio), total conversions and attempts, and games."""
    return (
        stats.filter(F.col("third_down_attempts") > 0)
        .groupBy("team")
        .agg(
            _mean("third_down_pct", 3).alias("avg_3rd_pct"),
            _sum_long("third_down_conv").alias("total_conversions"),
            _sum_long("third_down_attempts").alias("total_attempts"),
            F.count(F.lit(1)).alias("games"),
        )
        .orderBy(F.col("avg_3rd_pct").desc_nulls_last(), F.col("team").asc_nulls_first())
    )


def home_away_split(stats: DataFrame) -> DataFrame:
    """Mean rates at home, away, and where home status is unknown, in that order."""
    return (
        stats.groupBy("is_home")
        .agg(*_four_means(TEAM_MEANS), F.count(F.lit(1)).alias("games"))
        .orderBy(F.col("is_home").desc_nulls_last())
    )


def big_play_leaders(stats: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` team-seasons with the highest mean share of plays gaining 20 yards or more."""
    return (
        stats.groupBy("team", "season")
        .agg(
            _mean("big_play_pct", 3).alias("avg_big_play_pct"),
            _sum_long("big_plays").alias("total_big_plays"),
            F.count(F.lit(1)).alias("games"),
        )
        .orderBy(
            F.col("avg_big_play_pct").desc_nulls_last(),
            F.col("team").asc_nulls_first(),
            F.col("season").asc_nulls_first(),
        )
        .limit(k)
    )


def league_averages(stats: DataFrame, with_big_plays: bool = True) -> DataFrame:
    """One row of league-wide means of the rounded per-game rates over all team-game rows."""
    cols = [
        _mean("yards_per_play", 2).alias("avg_ypp"),
        _mean("success_rate", 3).alias("avg_success_rate"),
        _mean("third_down_pct", 3).alias("avg_3rd_pct"),
    ]
    if with_big_plays:
        cols.append(_mean("big_play_pct", 3).alias("avg_big_play_pct"))
    cols.append(_mean("avg_ppa", 4).alias("avg_ppa"))
    return stats.agg(*cols)


def team_season_report_card(stats: DataFrame) -> DataFrame:
    """Per team and season: games, the five mean rates, and season totals of plays, yards,
    third-down attempts and conversions, and big plays."""
    return stats.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"),
        _mean("yards_per_play", 2).alias("avg_ypp"),
        _mean("success_rate", 3).alias("avg_success_rate"),
        _mean("third_down_pct", 3).alias("avg_3rd_pct"),
        _mean("big_play_pct", 3).alias("avg_big_play_pct"),
        _mean("avg_ppa", 4).alias("avg_ppa"),
        _sum_long("plays").alias("total_plays"),
        _sum_long("total_yards").alias("total_yards"),
        _sum_long("third_down_attempts").alias("total_third_down_attempts"),
        _sum_long("third_down_conv").alias("total_third_down_conv"),
        _sum_long("big_plays").alias("total_big_plays"),
    )


def _team_dimension(teams: DataFrame, *cols: str) -> DataFrame:
    """The team list reduced to the given columns. The list holds one row per team name, so a
    join on ``team`` never multiplies rows; it is small and grows only with the number of teams,
    so Spark broadcasts it when its measured size is under the broadcast threshold."""
    return teams.select("team", *cols)


def conference_offense_summary(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Mean rates per season and the offense's conference from the team list. A team missing from
    the list, a null team or a null conference falls in the null-conference group.

    Two hash aggregations instead of a distinct count: per (season, conference, team) the scaled
    sums and counts of each rate, then their totals per (season, conference) and the number of
    non-null teams."""
    conf = _team_dimension(teams, "conference")
    joined = stats.join(conf, on="team", how="left")
    rates = [("yards_per_play", 2, "avg_ypp"), ("success_rate", 3, "avg_success_rate"),
             ("third_down_pct", 3, "avg_3rd_pct"), ("avg_ppa", 4, "avg_ppa")]
    per_team = joined.groupBy("season", "conference", "team").agg(
        F.count(F.lit(1)).alias("_games"),
        *[scaled_sum(c, STORED_SCALE[c]).alias(f"_sum_{c}") for c, _, _ in rates],
        *[F.count(scaled_units(c, STORED_SCALE[c])).alias(f"_n_{c}") for c, _, _ in rates],
    )
    totals = per_team.groupBy("season", "conference").agg(
        F.count("team").alias("teams"),
        F.sum("_games").cast("long").alias("games"),
        *[F.sum(f"_sum_{c}").alias(f"_sum_{c}") for c, _, _ in rates],
        *[F.sum(f"_n_{c}").alias(f"_n_{c}") for c, _, _ in rates],
    )
    return totals.select(
        "season", "conference", "teams", "games",
        *[
            round_ratio(F.col(f"_sum_{c}"), F.col(f"_n_{c}") * F.lit(10 ** STORED_SCALE[c]), out).alias(name)
            for c, out, name in rates
        ],
    )


def listed_team_rows(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Team-game rows whose team is one of the requested (listed) teams."""
    listed = teams.filter(F.col("is_listed")).select("team").distinct()
    return stats.join(listed, on="team", how="left_semi")


def listed_team_season_trends(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Season trends over the requested teams' own offensive rows only."""
    return season_trends(listed_team_rows(stats, teams))
