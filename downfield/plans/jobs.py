"""Batch jobs: convert raw plays, re-convert one season, build the stats table, refresh both.

Each job is plain DataFrame code between a read and a write. A stage that fails raises, so the
next stage never runs on stale input.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.operators import reports
from downfield.operators.plays import clean_plays, rejected_rows
from downfield.operators.stats import filter_game_stats, order_game_stats, team_game_stats
from downfield.sources.sinks import (
    read_game_stats,
    read_plays,
    write_game_stats,
    write_plays,
    replace_quarantined_season,
    write_quarantine,
)


@dataclass(frozen=True)
class ConvertResult:
    plays_path: str
    quarantine_path: str
    rows_written: int
    quarantined: int


def convert_raw_plays(
    feed: DataFrame, plays_path: str, quarantine_path: str, dedupe: bool = True
) -> ConvertResult:
    """Raw feed to the clean plays table, replacing it. Keyless rows go to the quarantine table
    and are counted; the remaining rows are de-duplicated to one copy per play (unless
    ``dedupe`` is false), typed, and written partitioned by season and week."""
    quarantined = write_quarantine(rejected_rows(feed), quarantine_path)
    written = write_plays(clean_plays(feed, dedupe=dedupe), plays_path)
    return ConvertResult(plays_path, quarantine_path, written, quarantined)


def reconvert_season(
    feed: DataFrame, season: int, plays_path: str, quarantine_path: str
) -> ConvertResult:
    """Re-convert one season from the raw feed into an existing plays table, overwriting only the
    (season, week) partitions present in the new rows; every other partition is kept. The season
    filter is on the feed's ``year`` column, so it reaches the scan as a pushed filter."""
    season_feed = feed.filter(F.col("year") == F.lit(int(season)))
    quarantined = replace_quarantined_season(rejected_rows(season_feed), season, quarantine_path)
    written = write_plays(clean_plays(season_feed), plays_path, replace_partitions_only=True)
    return ConvertResult(plays_path, quarantine_path, written, quarantined)


def build_team_game_stats(spark: SparkSession, plays_path: str, stats_path: str) -> int:
    """Read the plays table, roll it up to team-game rows and replace the stats table, written in
    (season, week, team, gameId) order. Returns the rows written."""
    stats = team_game_stats(read_plays(spark, plays_path))
    return write_game_stats(order_game_stats(stats), stats_path)


class StageError(RuntimeError):
    """A stage of a multi-stage job failed; later stages did not run."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Report an error inside the block as that of the named stage."""
    try:
        yield
    except Exception as err:
        raise StageError(name, err) from err


@dataclass(frozen=True)
class RefreshResult:
    plays_written: int
    quarantined: int
    team_game_rows: int
    plays_path: str
    stats_path: str


def refresh_stats(spark: SparkSession, feed: DataFrame, work_dir: str) -> RefreshResult:
    """The whole batch job: convert raw plays, then build and write the stats table from the
    plays table as written. A failing stage raises ``StageError`` naming it, and no later stage
    runs, so stale plays are never aggregated."""
    stats_path = f"{work_dir}/stats"
    with stage("convert"):
        converted = convert_raw_plays(feed, f"{work_dir}/plays", f"{work_dir}/quarantine")
    with stage("aggregate"):
        rows = build_team_game_stats(spark, converted.plays_path, stats_path)
    return RefreshResult(converted.rows_written, converted.quarantined, rows, converted.plays_path, stats_path)


def refresh_summary(spark: SparkSession, result: RefreshResult) -> DataFrame:
    """One row: rows written by the conversion, rows in the stats table as read back, and the
    league averages (without the big-play column) over the written stats."""
    stats = read_game_stats(spark, result.stats_path)
    averages = reports.league_averages(stats, with_big_plays=False)
    rows_read = stats.agg(F.count(F.lit(1))).scalar()
    return averages.select(
        F.lit(result.plays_written).cast("long").alias("plays_written"),
        rows_read.alias("team_game_rows"),
        "avg_ypp",
        "avg_success_rate",
        "avg_3rd_pct",
        "avg_ppa",
    )


REPORT_NAMES = (
    "team_season_offense",
    "season_trends",
    "top_games",
    "third_down_by_team",
    "home_away_split",
    "big_play_leaders",
)


def run_reports(
    spark: SparkSession, stats_path: str, team: str | None = None, season: int | None = None
) -> dict[str, DataFrame]:
    """Read the stats table, apply the optional team and season filters, and return the six
    standard reports, lazily. The filters reach the Parquet scan as pushed filters."""
    stats = filter_game_stats(read_game_stats(spark, stats_path), team=team, season=season)
    return {
        "team_season_offense": reports.team_season_offense(stats),
        "season_trends": reports.season_trends(stats),
        "top_games": reports.top_games(stats),
        "third_down_by_team": reports.third_down_by_team(stats),
        "home_away_split": reports.home_away_split(stats),
        "big_play_leaders": reports.big_play_leaders(stats),
    }
