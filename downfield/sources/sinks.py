"""Writing the plays, quarantine and stats tables.

Row counts come from an ``Observation`` attached directly under the write, after any shuffle, so
it runs in the write's own result tasks: a table is read once per write rather than once to
count and again to write, and a stage re-run after a lost executor cannot count rows twice
(result-task metric updates are applied once per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from downfield.operators.history import HISTORY_COLUMNS
from downfield.schema import PARTITION_COLUMNS, PLAYS_COLUMNS, PLAYS_SCHEMA

# Partitions of at most this many bytes after the pre-write rebalance (AQE splits larger ones).
TARGET_FILE_BYTES = 128 * 1024 * 1024


def _observed_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_plays(plays: DataFrame, path: str, replace_partitions_only: bool = False) -> int:
    """Write clean plays as Snappy Parquet partitioned by season and week; return rows written.

    Rows are rebalanced on the partition keys first, so each (season, week) folder gets a few
    large files instead of one small file per upstream task; adaptive execution splits a heavy
    week across tasks. ``replace_partitions_only`` overwrites just the partitions present in
    ``plays`` (dynamic overwrite) and keeps every other partition; otherwise the table is
    replaced.
    """
    balanced = plays.select(*PLAYS_COLUMNS).hint("rebalance", *PARTITION_COLUMNS)
    df, obs = _observed_count(balanced, "plays_written")
    writer = (
        df.write.mode("overwrite")
        .option("compression", "snappy")
        .partitionBy(*PARTITION_COLUMNS)
    )
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)
    return int(obs.get["rows"])


def write_quarantine(rejects: DataFrame, path: str) -> int:
    """Write rejected rows, as they were read, to a Parquet quarantine table partitioned by year,
    replacing it; return the count."""
    df, obs = _observed_count(rejects, "quarantined")
    df.write.mode("overwrite").partitionBy("year").option("compression", "snappy").parquet(path)
    return int(obs.get["rows"])


def replace_quarantined_season(rejects: DataFrame, season: int, path: str) -> int:
    """Replace one season's rows of the quarantine table, also if there are none now, so converting a
    season again never lists a row twice; return the count."""
    df, obs = _observed_count(rejects.drop("year"), "quarantined")
    df.write.mode("overwrite").option("compression", "snappy").parquet(f"{path}/year={int(season)}")
    return int(obs.get["rows"])


def write_game_stats(stats: DataFrame, path: str) -> int:
    """Replace the stats table with unpartitioned Snappy Parquet; return rows written. The caller
    orders rows (``order_game_stats``) when files should be laid out in table order."""
    df, obs = _observed_count(stats, "stats_written")
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return int(obs.get["rows"])


def read_plays(spark, path: str) -> DataFrame:
    """The plays table with its partition columns recovered, in schema column order."""
    return spark.read.schema(PLAYS_SCHEMA).parquet(path).select(*PLAYS_COLUMNS)


def read_game_stats(spark, path: str, view: str | None = None) -> DataFrame:
    """The stats table; optionally also exposed to SQL under ``view``."""
    df = spark.read.parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def write_play_history(history: DataFrame, path: str) -> int:
    """Replace the history table (see ``operators.history``), partitioned like the plays table; return rows
    written."""
    df, obs = _observed_count(history.hint("rebalance", *PARTITION_COLUMNS), "versions_written")
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*PARTITION_COLUMNS).parquet(path)
    return int(obs.get["rows"])


def read_play_history(spark, path: str) -> DataFrame:
    """The history table with its partition columns recovered, in order. Filters on ``valid_from`` and
    ``valid_to`` reach the scan, which skips files whose versions all lie elsewhere."""
    schema = f"{PLAYS_SCHEMA.toDDL()}, valid_from timestamp, valid_to timestamp"
    return spark.read.schema(schema).parquet(path).select(*HISTORY_COLUMNS)
