"""Named queries over a folder of landed tables.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``{tables_dir}/{name}.parquet``, and returns a DataFrame; optional keyword arguments carry the
query's parameters. Jobs that must write (conversion, stats, landing, quarantine) write under a
fresh folder inside the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.operators import (
    approx,
    drive_values,
    drives,
    games,
    history,
    ingest,
    players,
    ppa_model,
    ratings,
    reports,
    text_search,
    thresholds,
    win_model,
)
from downfield.operators import fetch_runs as log_runs
from downfield.operators import scoring_runs as score_runs
from downfield.operators.plays import clean_plays, filter_plays, tag_plays
from downfield.operators.stats import filter_game_stats, team_game_stats
from downfield.plans import incremental, jobs
from downfield.schema import RAW_WITH_PATH_COLUMNS, TAGGED_COLUMNS
from downfield.sources import payloads as payload_io
from downfield.sources.sinks import read_game_stats, read_play_history, read_plays, write_play_history
from downfield.sources.tables import new_work_dir, read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_feed")


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean plays without their text, which none of the reports returns."""
    return clean_plays(_feed(spark, tables_dir), with_text=False)


def _stats(
    spark: SparkSession, tables_dir: str, team: str | None = None, season: int | None = None
) -> DataFrame:
    return filter_game_stats(team_game_stats(_plays(spark, tables_dir)), team=team, season=season)


# --- raw feed and conversion ------------------------------------------------------------------


def scan_raw_plays(spark: SparkSession, tables_dir: str, season: int | None = None) -> DataFrame:
    """Raw plays of one season (or all) as landed: 27 source fields plus year and week."""
    feed = _feed(spark, tables_dir)
    if season is not None:
        feed = feed.filter(F.col("year") == F.lit(int(season)))
    return feed.select(*RAW_WITH_PATH_COLUMNS)


def convert_raw_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the whole raw feed into a freshly written plays table and read it back."""
    work = new_work_dir(spark, "convert")
    result = jobs.convert_raw_plays(_feed(spark, tables_dir), f"{work}/plays", f"{work}/quarantine")
    return read_plays(spark, result.plays_path)


def reconvert_season(spark: SparkSession, tables_dir: str, season: int = 2023) -> DataFrame:
    """Write the plays table from the whole feed, then re-convert one season into it, replacing
    only that season's partitions; returns the whole table after the second write."""
    work = new_work_dir(spark, "reconvert")
    feed = _feed(spark, tables_dir)
    jobs.convert_raw_plays(feed, f"{work}/plays", f"{work}/quarantine")
    jobs.reconvert_season(feed, season, f"{work}/plays", f"{work}/quarantine")
    return read_plays(spark, f"{work}/plays")


def plays_as_of(spark: SparkSession, tables_dir: str, moment: dt.datetime | None = None) -> DataFrame:
    """Write the history of the plays table and read it back: every version of every play, or those that
    stood at ``moment``."""
    path = f"{new_work_dir(spark, 'history')}/plays"
    write_play_history(history.play_history(_feed(spark, tables_dir)), path)
    versions = read_play_history(spark, path)
    return versions if moment is None else versions.filter(history.valid_at(moment))


# --- rollup and reports -----------------------------------------------------------------------


def tag_scrimmage_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean scrimmage plays from the offense's view with their flags."""
    return tag_plays(_plays(spark, tables_dir)).select(*TAGGED_COLUMNS)


def build_team_game_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the feed, build and write the stats table from the written plays, read it back."""
    work = new_work_dir(spark, "stats")
    result = jobs.refresh_stats(spark, _feed(spark, tables_dir), work)
    return read_game_stats(spark, result.stats_path)


def team_game_stats_raw_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stats rollup over every raw copy as read: no quarantine, no de-duplication."""
    feed = _feed(spark, tables_dir)
    raw = feed.select(*RAW_WITH_PATH_COLUMNS).withColumnRenamed("year", "season")
    return team_game_stats(raw)


def league_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League-wide means of the rounded per-game rates."""
    return reports.league_averages(_stats(spark, tables_dir))


def team_season_offense(
    spark: SparkSession, tables_dir: str, team: str | None = None, season: int | None = None
) -> DataFrame:
    """Mean offensive rates per team and season."""
    return reports.team_season_offense(_stats(spark, tables_dir, team, season))


def season_trends(
    spark: SparkSession, tables_dir: str, team: str | None = None, season: int | None = None
) -> DataFrame:
    """League-wide mean rates per season, with total plays."""
    return reports.season_trends(_stats(spark, tables_dir, team, season))


def top_games(
    spark: SparkSession, tables_dir: str, team: str | None = None, season: int | None = None
) -> DataFrame:
    """The ten team-games with the highest yards per play."""
    return reports.top_games(_stats(spark, tables_dir, team, season))


def third_down_by_team(
    spark: SparkSession, tables_dir: str, team: str | None = None, season: int | None = None
) -> DataFrame:
    """Mean per-game third-down rate per team, over games with an attempt."""
    return reports.third_down_by_team(_stats(spark, tables_dir, team, season))


def home_away_split(
    spark: SparkSession, tables_dir: str, team: str | None = None, season: int | None = None
) -> DataFrame:
    """Mean rates at home, away and with unknown home status."""
    return reports.home_away_split(_stats(spark, tables_dir, team, season))


def big_play_leaders(
    spark: SparkSession, tables_dir: str, team: str | None = None, season: int | None = None
) -> DataFrame:
    """The twenty team-seasons with the highest mean big-play share."""
    return reports.big_play_leaders(_stats(spark, tables_dir, team, season))


def team_season_report_card(
    spark: SparkSession, tables_dir: str, team: str | None = None, season: int | None = None
) -> DataFrame:
    """Means and season totals per team and season."""
    return reports.team_season_report_card(_stats(spark, tables_dir, team, season))


def conference_offense_summary(
    spark: SparkSession, tables_dir: str, team: str | None = None, season: int | None = None
) -> DataFrame:
    """Mean rates per season and offense conference."""
    return reports.conference_offense_summary(
        _stats(spark, tables_dir, team, season), read_table(spark, tables_dir, "teams")
    )


def listed_team_season_trends(
    spark: SparkSession, tables_dir: str, team: str | None = None, season: int | None = None
) -> DataFrame:
    """Season trends over the listed teams' own rows."""
    return reports.listed_team_season_trends(
        _stats(spark, tables_dir, team, season), read_table(spark, tables_dir, "teams")
    )


def run_reports(
    spark: SparkSession, tables_dir: str, team: str | None = None, season: int | None = None
) -> DataFrame:
    """Build and write the stats table, then run the six standard reports over it with the
    optional filters; returned as one table of (report, position, row as JSON)."""
    work = new_work_dir(spark, "reports")
    result = jobs.refresh_stats(spark, _feed(spark, tables_dir), work)
    out = None
    for name, df in jobs.run_reports(spark, result.stats_path, team=team, season=season).items():
        # Reports have at most a row for each team and season, so one task can number them.
        ordered = df.withColumn("_place", F.monotonically_increasing_id())
        rows = ordered.select(
            F.lit(name).alias("report"),
            F.row_number().over(Window.orderBy("_place")).alias("position"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def refresh_stats_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch job, summarised in one row of counts and league averages."""
    work = new_work_dir(spark, "refresh")
    result = jobs.refresh_stats(spark, _feed(spark, tables_dir), work)
    return jobs.refresh_summary(spark, result)


def drive_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drive: who had the ball, where it began, its plays and yards, and whether it scored."""
    return drives.drive_results(_plays(spark, tables_dir))


def drive_state_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected points of every down, distance and field position, before the drive ends."""
    return drive_values.drive_state_values(_plays(spark, tables_dir))


def game_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: who played, the final score and who won."""
    return games.game_results(_plays(spark, tables_dir))


def scoring_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game, its longest run of unanswered points and the score at which it began."""
    plays = _plays(spark, tables_dir)
    return score_runs.scoring_runs(plays, games.game_results(plays))


def team_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season's teams ranked by whom they beat."""
    return games.team_strength(game_results(spark, tables_dir))


def player_season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rushing, passing and receiving totals per player, team and season, read from the play texts."""
    return players.player_season_stats(clean_plays(_feed(spark, tables_dir)))


def play_text_search(
    spark: SparkSession,
    tables_dir: str,
    searches: tuple[str, ...] = ("fumble recovered", "FG missed", "intercepted return 40", "ruling stands"),
) -> DataFrame:
    """Index the play descriptions, and find the ten best plays for each of ``searches`` from the index."""
    index = new_work_dir(spark, "text-index")
    text_search.write_text_index(clean_plays(_feed(spark, tables_dir)), index)
    return text_search.search_plays(spark, index, searches)


def calibrate_success_thresholds(
    spark: SparkSession, tables_dir: str, used: tuple[float, float, float, float] = (0.5, 0.7, 1.0, 1.0)
) -> DataFrame:
    """Per down, the success threshold in use against the one that agrees best with positive ppa."""
    return thresholds.calibrate_success_thresholds(_plays(spark, tables_dir), used)


# --- ingest bookkeeping -----------------------------------------------------------------------


def _grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.request_grid(read_table(spark, tables_dir, "teams"))


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.stored_paths(read_table(spark, tables_dir, "raw_objects"))


def request_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slice to request: listed team x season x week, with key and path."""
    return _grid(spark, tables_dir)


def list_landed_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slice files in the store listing, with sizes."""
    return ingest.landed_slices(read_table(spark, tables_dir, "raw_objects"))


def pending_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid slices not stored yet."""
    return ingest.pending_requests(_grid(spark, tables_dir), _stored(spark, tables_dir))


def ingest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid slices counted by ingest outcome."""
    return ingest.ingest_outcomes(
        _grid(spark, tables_dir), _stored(spark, tables_dir), read_table(spark, tables_dir, "fetch_attempts")
    )


def fetch_runs(spark: SparkSession, tables_dir: str, idle: dt.timedelta = log_runs.IDLE) -> DataFrame:
    """The fetch log divided into downloader runs by pauses of more than ``idle``, and what each achieved."""
    return log_runs.fetch_runs(read_table(spark, tables_dir, "fetch_attempts"), idle)


def reconcile_fetch_with_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grid slice: last fetch, stored file and landed plays compared."""
    return ingest.reconcile_fetch_with_landed(
        _grid(spark, tables_dir),
        _stored(spark, tables_dir),
        read_table(spark, tables_dir, "fetch_attempts"),
        _feed(spark, tables_dir),
    )


def late_landed_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slices whose file landed 30 days or more after their last play."""
    return ingest.late_landed_slices(_feed(spark, tables_dir))


# --- captured payloads ------------------------------------------------------------------------


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_payloads")


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured bodies decoded into typed play rows."""
    return payload_io.decode_payloads(_payloads(spark, tables_dir))


def split_corrupt_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every element, write the rejects with their reason to a quarantine table, and
    return the classification."""
    records = payload_io.split_corrupt_records(_payloads(spark, tables_dir))
    result = payload_io.write_split_records(records, f"{new_work_dir(spark, 'split')}/records")
    return payload_io.read_split_records(spark, result)


def preview_raw_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First three plays and play count of every captured body."""
    return payload_io.preview_raw_slices(_payloads(spark, tables_dir))


def scan_raw_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured bodies read with an inferred schema: schema, count and key fields."""
    return payload_io.scan_raw_inferred(_payloads(spark, tables_dir))


def ingest_payload_slices(spark: SparkSession, tables_dir: str, raw_root: str | None = None) -> DataFrame:
    """Land captured bodies not yet stored (per the store listing, or already under
    ``raw_root``) as raw slice files; returns the slices this run landed."""
    work = new_work_dir(spark, "land")
    root = raw_root or f"{work}/raw"
    listed = _stored(spark, tables_dir)
    already = payload_io.list_raw_store(spark, root).select("path")
    stored = listed.unionByName(already)
    return payload_io.land_payload_slices(spark, _payloads(spark, tables_dir), stored, root, f"{work}/staged")


def infer_slice_schemas(
    spark: SparkSession, tables_dir: str, year: int | None = None, week: int | None = None, team: str | None = None
) -> DataFrame:
    """The schema each captured body really has, field by field, and where it departs from the play schema."""
    return payload_io.infer_slice_schemas(_payloads(spark, tables_dir), year=year, week=week, team=team)


def convert_slice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every captured slice as a raw JSON file, convert the files into a plays table, read it back."""
    work = new_work_dir(spark, "slice-files")
    nothing = spark.createDataFrame([], "path string")
    payload_io.store_slice_files(_payloads(spark, tables_dir), nothing, f"{work}/raw")
    feed = payload_io.slice_file_plays(payload_io.read_slice_files(spark, f"{work}/raw"))
    return read_plays(spark, jobs.convert_raw_plays(feed, f"{work}/plays", f"{work}/quarantine").plays_path)


def load_new_slices_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the captured slices that the store listing lacks, write the plays and stats tables from the feed and
    the new slices together, and return the stats table."""
    work = new_work_dir(spark, "load")
    result = incremental.load_new_slices(
        spark, _feed(spark, tables_dir), _payloads(spark, tables_dir), _stored(spark, tables_dir), f"{work}/raw", f"{work}/tables"
    )
    return read_game_stats(spark, result.tables.stats_path)


# --- estimates and models ---------------------------------------------------------------------


def approx_distinct_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: raw rows and estimated distinct games and plays."""
    return approx.approx_distinct_games(_feed(spark, tables_dir))


def approx_yards_gained_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile gains per offense and season."""
    return approx.approx_yards_gained_quantiles(_plays(spark, tables_dir))


def opponent_adjusted_ypp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-norm offensive and defensive yards-per-play ratings per season."""
    return ratings.opponent_adjusted_ypp(_stats(spark, tables_dir))


def expected_points_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out plays with the ppa predicted by a model trained on the others."""
    return ppa_model.expected_points_model(_plays(spark, tables_dir))


def team_week_ratings_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, its offensive rating over each week's schedule to date and the change from the week before."""
    return ratings.team_week_ratings_drift(_stats(spark, tables_dir))


def win_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays of held-out games with the offense's chance of winning, learnt from the other games."""
    return win_model.win_probability_model(_plays(spark, tables_dir))
