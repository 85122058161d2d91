"""The ingest loop restated as tables: what to request, what is stored, what happened.

A request is a slice (season, week, team). The grid is every listed team for every season and
week; the store listing says which slice files exist; the fetch log holds every HTTP attempt.
Joining these answers what a sequential downloader tracks in loop state: which slices are
pending, how each slice ended, and whether the landed plays agree with what the fetch reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions.keys import parse_slice_path, slice_path, team_key
from downfield.functions.timeparse import parse_wallclock
from downfield.operators.plays import has_keys

# The request space: regular-season weeks 1-15 of seasons 2021-2025.
DEFAULT_SEASONS = tuple(range(2021, 2026))
DEFAULT_WEEKS = tuple(range(1, 16))

OUTCOMES = ("skipped", "not_attempted", "failed", "empty", "success")

GRID_COLUMNS = ["year", "week", "team", "team_key", "path"]


def request_grid(
    teams: DataFrame,
    seasons: tuple[int, ...] = DEFAULT_SEASONS,
    weeks: tuple[int, ...] = DEFAULT_WEEKS,
) -> DataFrame:
    """Every (season, week, listed team) slice with its file key and raw-store path. Seasons and
    weeks are exploded per team row, a narrow step with no join."""
    listed = teams.filter(F.col("is_listed")).select("team")
    grid = listed.select(
        F.explode(F.array(*[F.lit(int(s)) for s in seasons])).alias("year"),
        F.explode(F.array(*[F.lit(int(w)) for w in weeks])).alias("week"),
        "team",
    ).withColumn("team_key", team_key("team"))
    return grid.select("year", "week", "team", "team_key", slice_path("year", "week", "team_key").alias("path"))


def landed_slices(raw_objects: DataFrame) -> DataFrame:
    """Slice files in the store listing: year, week and team key read from the path, and size.
    Leftovers (``.tmp``, ``.bak``) and any other path are ignored."""
    parts = parse_slice_path("path")
    return (
        raw_objects.select(parts["year"].alias("year"), parts["week"].alias("week"),
                           parts["team_key"].alias("team_key"), F.col("bytes").cast("long"))
        .filter(F.col("team_key").isNotNull() & F.col("year").isNotNull() & F.col("week").isNotNull())
    )


def stored_paths(raw_objects: DataFrame) -> DataFrame:
    """Distinct object paths in the store listing."""
    return raw_objects.select("path").distinct()


def pending_requests(grid: DataFrame, stored: DataFrame) -> DataFrame:
    """Grid slices whose exact path is not stored, so an interrupted ingest resumes there."""
    return grid.join(stored.select("path"), on="path", how="left_anti").select(*GRID_COLUMNS)


def last_attempts(fetch_attempts: DataFrame) -> DataFrame:
    """Each requested slice's last HTTP attempt: latest ``attempted_at``, then greatest
    ``attempt_id``. Logged-twice rows are identical, so either copy serves."""
    w = Window.partitionBy("year", "week", "team").orderBy(
        F.col("attempted_at").desc_nulls_last(), F.col("attempt_id").desc_nulls_last()
    )
    return (
        fetch_attempts.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("year", "week", "team", "http_status", "n_plays", "attempted_at", "attempt_id")
    )


def outcome_of(stored: Column, attempted: Column, status: Column, n_plays: Column) -> Column:
    """First matching ingest outcome of a slice."""
    failed = status.isNull() | (status == 429) | status.between(500, 599)
    return (
        F.when(stored, "skipped")
        .when(~attempted, "not_attempted")
        .when(failed, "failed")
        .when(status != 200, "empty")
        .when(F.coalesce(n_plays, F.lit(0)) <= 0, "empty")
        .otherwise("success")
    )


def slice_outcomes(grid: DataFrame, stored: DataFrame, fetch_attempts: DataFrame) -> DataFrame:
    """Per grid slice: stored flag, last attempt's status and play count, and outcome."""
    flagged = grid.join(
        stored.select("path").withColumn("_stored", F.lit(True)), on="path", how="left"
    )
    last = last_attempts(fetch_attempts).withColumn("_attempted", F.lit(True))
    joined = flagged.join(last, on=["year", "week", "team"], how="left")
    stored_flag = F.coalesce(F.col("_stored"), F.lit(False))
    attempted = F.coalesce(F.col("_attempted"), F.lit(False))
    return joined.select(
        *GRID_COLUMNS,
        stored_flag.alias("stored"),
        F.col("http_status").alias("last_status"),
        F.col("n_plays").alias("last_n_plays"),
        outcome_of(stored_flag, attempted, F.col("http_status"), F.col("n_plays")).alias("outcome"),
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Slices per outcome, every outcome reported even at zero."""
    counts = outcomes.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    pairs = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return counts.selectExpr(f"stack({len(OUTCOMES)}, {pairs}) as (outcome, slices)").select(
        "outcome", F.col("slices").cast("long")
    )


def ingest_outcomes(grid: DataFrame, stored: DataFrame, fetch_attempts: DataFrame) -> DataFrame:
    """Grid slices counted by outcome: skipped (stored), not_attempted, failed (no response,
    429 or 5xx), empty (another non-200 status, or no plays) and success."""
    return count_outcomes(slice_outcomes(grid, stored, fetch_attempts))


def feed_per_slice(feed: DataFrame) -> DataFrame:
    """Per landed slice in the feed: rows (repeats counted) and distinct keyed plays."""
    return feed.groupBy("year", "week", "team_key").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_distinct(F.when(has_keys(), F.struct("gameId", "id"))).alias("distinct_plays"),
    )


def reconcile_fetch_with_landed(
    grid: DataFrame, stored: DataFrame, fetch_attempts: DataFrame, feed: DataFrame
) -> DataFrame:
    """Per grid slice: the last fetch's status and play count, whether a file is stored, and the
    rows and distinct plays that landed in the feed; ``mismatch`` flags a stored file without
    feed rows (or the reverse), or a 200 whose play count differs from the distinct plays."""
    per_slice = slice_outcomes(grid, stored, fetch_attempts)
    landed = feed_per_slice(feed)
    joined = per_slice.join(landed, on=["year", "week", "team_key"], how="left")
    feed_rows = F.coalesce(F.col("feed_rows"), F.lit(0)).cast("long")
    distinct_plays = F.coalesce(F.col("distinct_plays"), F.lit(0)).cast("long")
    count_differs = (
        (F.col("last_status") == 200)
        & F.col("last_n_plays").isNotNull()
        & (F.col("last_n_plays") != distinct_plays)
    )
    mismatch = (F.col("stored") != (feed_rows > 0)) | F.coalesce(count_differs, F.lit(False))
    return joined.select(
        "year", "week", "team", "last_status", "last_n_plays", "stored",
        feed_rows.alias("feed_rows"), distinct_plays.alias("distinct_plays"), mismatch.alias("mismatch"),
    )


def late_landed_slices(feed: DataFrame, min_days: float = 30.0) -> DataFrame:
    """Landed slices whose file arrived at least ``min_days`` after the slice's last play (by
    parsed wallclock): year, week, team_key, landed_at, last_play_at, lag_days and rows. Slices
    without any readable wallclock cannot be judged and are left out."""
    per_slice = feed.groupBy("year", "week", "team_key", "landed_at").agg(
        F.max(parse_wallclock("wallclock")).alias("last_play_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    lag = (F.unix_micros("landed_at") - F.unix_micros("last_play_at")) / F.lit(86_400_000_000.0)
    return (
        per_slice.filter(lag >= F.lit(min_days))
        .withColumn("lag_days", F.round(lag, 3))
        .select("year", "week", "team_key", "landed_at", "last_play_at", "lag_days", "rows")
    )
