"""Keeping the ingest outcome counts current as fetch-log rows arrive.

The fetch log is read as a file stream. A stateful streaming aggregation keyed by slice keeps
each slice's latest attempt (latest ``attempted_at``, then greatest ``attempt_id``), so a newer
attempt replaces the slice's earlier outcome and a repeated log row changes nothing. Each
micro-batch merges the changed slices into a last-attempt table (one row per requested slice,
so bounded by the request grid) and recomputes the five outcome counts from it, the grid and
the store listing. Each batch writes both tables to new folders, the counts last, and goes on from the
last batch that was written to the end, so one that stops half-way is done again without loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from downfield.operators.ingest import ingest_outcomes
from downfield.schema import FETCH_LOG_SCHEMA
from downfield.sources.tables import last_complete_batch, write_batch

SLICE_KEY = ["year", "week", "team"]


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
IN_MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep state in RocksDB (on local disk, checkpointed to the checkpoint folder)
    instead of executor heap, unless the session already names another provider: the state
    grows with the number of slices fetched."""
    current = spark.conf.get(STATE_PROVIDER_KEY, IN_MEMORY_PROVIDER)
    if current == IN_MEMORY_PROVIDER:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


@dataclass(frozen=True)
class OutcomeStreamPaths:
    root: str

    @property
    def last_attempts(self) -> str:
        return f"{self.root}/last_attempts"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/outcomes"


def fetch_log_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FETCH_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def latest_attempt_state(log: DataFrame) -> DataFrame:
    """Per slice: its latest attempt so far."""
    last = F.max(F.struct("attempted_at", "attempt_id", "http_status", "n_plays", "attempt")).alias("last")
    return log.groupBy(*SLICE_KEY).agg(last)


def apply_attempts(
    spark: SparkSession, changed: DataFrame, paths: OutcomeStreamPaths, grid: DataFrame, stored: DataFrame, batch: int
) -> None:
    """Merge changed slices into the last-attempt table, then write the outcome counts."""
    last = last_complete_batch(spark, paths.outcomes)
    if last is not None and last >= batch:
        return
    rows = changed.select(*SLICE_KEY, "last.*")
    if last is not None:
        existing = spark.read.parquet(f"{paths.last_attempts}/batch={last}")
        rows = existing.join(changed.select(*SLICE_KEY), on=SLICE_KEY, how="left_anti").unionByName(rows)
    write_batch(rows, paths.last_attempts, batch)
    attempts = spark.read.parquet(f"{paths.last_attempts}/batch={batch}")
    write_batch(ingest_outcomes(grid, stored, attempts), paths.outcomes, batch)


def start_outcome_stream(
    spark: SparkSession,
    landing_dir: str,
    paths: OutcomeStreamPaths,
    grid: DataFrame,
    stored: DataFrame,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    use_disk_backed_state(spark)
    writer = (
        latest_attempt_state(fetch_log_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(lambda df, batch: apply_attempts(df.sparkSession, df, paths, grid, stored, batch))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_outcome_stream_until_caught_up(
    spark: SparkSession, landing_dir: str, paths: OutcomeStreamPaths, grid: DataFrame, stored: DataFrame,
    max_files_per_trigger: int | None = None,
) -> None:
    query = start_outcome_stream(spark, landing_dir, paths, grid, stored, max_files_per_trigger, True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_outcomes(spark: SparkSession, paths: OutcomeStreamPaths) -> DataFrame:
    """The counts as of the last batch written to the end."""
    last = last_complete_batch(spark, paths.outcomes)
    if last is None:
        raise FileNotFoundError(f"no batch has been completed under {paths.root}")
    return spark.read.parquet(f"{paths.outcomes}/batch={last}").select("outcome", "slices")
