"""The fetch log as a table that grows while the downloader runs.

Log files are appended by Spark's own Parquet sink, each exactly once, also after a stop. Whatever is worked
out from a log, such as ``operators.fetch_runs``, can be read from the table at any time; an attempt that was
logged late takes its place among the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from downfield.schema import FETCH_LOG_SCHEMA
from downfield.streaming.outcomes_stream import fetch_log_stream


def start_log_stream(
    spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start appending arriving log files to the table under ``root``, which also holds the checkpoint. With
    ``available_now`` the stream takes what has landed and stops."""
    writer = (
        fetch_log_stream(spark, landing_dir, max_files_per_trigger).writeStream.format("parquet")
        .option("path", f"{root}/fetch_log").option("checkpointLocation", f"{root}/_checkpoints/fetch_log").outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The log rows that have arrived."""
    return spark.read.schema(FETCH_LOG_SCHEMA).parquet(f"{root}/fetch_log")
