"""The fetch log divided into downloader runs, by the pauses between attempts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from downfield.operators.ingest import outcome_of

IDLE = dt.timedelta(hours=6)


def fetch_runs(log: DataFrame, idle: dt.timedelta = IDLE) -> DataFrame:
    """One row per run in the fetch ``log``: started_at, ended_at, attempts, retries, slices, how many of them
    ended in success, empty or failed, and the plays of the successful ones. A run ends when no attempt
    follows within ``idle``; log rows with the same attempt_id count once.

    No task goes through the whole log. Attempts are dealt over spans of ``idle``: inside one, no pause can be
    long enough to end a run, so the first and last attempt of each span tell where runs begin. There are only as
    many spans as the log's time has room for."""
    width = int(idle.total_seconds() * 1_000_000)
    attempts = log.dropDuplicates(["attempt_id"]).withColumn("at", F.unix_micros("attempted_at")).withColumn("span", F.floor(F.col("at") / width))
    spans = attempts.groupBy("span").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = W.orderBy("span")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > width, F.lit(True))
    runs = spans.withColumn("begins", begins).select("span", F.sum(F.col("begins").cast("int")).over(in_order).alias("run"))
    # A run's first attempts may be many, so slices are summed up before runs.
    last = F.max(F.struct("attempted_at", "attempt_id", "http_status", "n_plays")).alias("last")
    slices = attempts.join(runs, "span").groupBy("run", "year", "week", "team").agg(
        last, F.min("attempted_at").alias("started_at"), F.count("*").alias("attempts"), F.count_if(F.col("attempt") > 1).alias("retries")
    ).withColumn("outcome", outcome_of(F.lit(False), F.lit(True), F.col("last.http_status"), F.col("last.n_plays")))
    plays = F.sum(F.when(F.col("outcome") == "success", F.col("last.n_plays")))
    return slices.groupBy("run").agg(
        F.min("started_at").alias("started_at"),
        F.max("last.attempted_at").alias("ended_at"),
        F.sum("attempts").alias("attempts"),
        F.sum("retries").alias("retries"),
        F.count("*").alias("slices"),
        *[F.count_if(F.col("outcome") == name).alias(name) for name in ("success", "empty", "failed")],
        F.coalesce(plays, F.lit(0)).cast("long").alias("plays"),
    ).drop("run")
