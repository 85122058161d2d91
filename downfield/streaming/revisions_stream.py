"""Counting, while slices land, how often later copies of a play changed its content.

A streaming aggregation keeps the different copies of every play, with the time that each landed. A slice
that arrives late takes its place among the landings before it, so arrival order doesn't matter and
nothing is ever dropped. The state is on disk and not in memory.

Whenever copies of a play arrive, its row is written again, to a folder of that batch. A batch that stops
half-way is done again and replaces its folder; readers take the newest row of each play.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from downfield.operators.plays import has_keys
from downfield.schema import FEED_SCHEMA, KEY_COLUMNS, SOURCE_COLUMNS
from downfield.sources.tables import last_complete_batch, write_batch
from downfield.streaming.outcomes_stream import use_disk_backed_state
from downfield.streaming.plays_stream import feed_stream

# The fields in which copies of a play can differ.
CONTENT = [c for c in SOURCE_COLUMNS if c not in KEY_COLUMNS]
# A copy's values in the order in which copies of one landing are compared; the text counts last.
COPY_COLUMNS = ["team_key", *[c for c in CONTENT if c != "playText"], "year", "week", "playText"]

RESULT = StructType(
    [
        *[FEED_SCHEMA[c] for c in KEY_COLUMNS],
        StructField("landings", LongType()),
        StructField("revisions", LongType()),
        StructField("revised_fields", ArrayType(StringType())),
        StructField("last_revised", LongType()),
        StructField("batch", LongType()),
    ]
)


def collect_copies(copies: DataFrame) -> DataFrame:
    """The different copies of each play among the feed rows ``copies``: the key and ``copies``."""
    copy = F.struct(F.unix_micros("landed_at").alias("landed"), F.struct(*COPY_COLUMNS).alias("copy"))
    return copies.groupBy(*KEY_COLUMNS).agg(F.collect_set(copy).alias("copies"))


def count_revisions(plays: DataFrame) -> DataFrame:
    """For each play with its ``copies``: its landings, how many differ in content from the one before, the names
    of all fields that did, and the time of the last such landing."""
    ordered = plays.select(*KEY_COLUMNS, F.array_sort("copies").alias("copies"))

    def is_best(copy: Column, at: Column) -> Column:
        """Whether a copy is the greatest of its landing, so that the next one has another time."""
        return (at == F.size("copies") - 1) | ~F.get("copies", at + 1)["landed"].eqNullSafe(copy["landed"])

    best = ordered.select(*KEY_COLUMNS, F.filter("copies", is_best).alias("best"))

    def change(later: Column, at: Column) -> Column:
        before = F.get("best", at)["copy"]
        names = [F.when(~later["copy"][c].eqNullSafe(before[c]), F.lit(c)) for c in CONTENT]
        return F.struct(later["landed"].alias("landed"), F.array_compact(F.array(*names)).alias("fields"))

    changes = F.transform(F.slice("best", F.lit(2), F.size("best")), change)
    revised = best.select(
        *KEY_COLUMNS, F.size("best").cast("long").alias("landings"), F.filter(changes, lambda c: F.size(c["fields"]) > 0).alias("revised")
    )
    return revised.select(
        *KEY_COLUMNS,
        "landings",
        F.size("revised").cast("long").alias("revisions"),
        F.array_sort(F.array_distinct(F.flatten("revised.fields"))).alias("revised_fields"),
        F.try_element_at("revised", F.lit(-1))["landed"].alias("last_revised"),
    )


@dataclass(frozen=True)
class RevisionsPaths:
    """Where one revisions stream keeps its results and its checkpoint; start both anew or neither."""

    root: str

    @property
    def results(self) -> str:
        return f"{self.root}/revisions"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/revisions"


def start_revisions_stream(
    spark: SparkSession, landing_dir: str, paths: RevisionsPaths, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start counting revisions over the landing folder. With ``available_now`` the stream takes what has
    landed and stops; otherwise it keeps running."""
    use_disk_backed_state(spark)
    copies = feed_stream(spark, landing_dir, max_files_per_trigger).filter(has_keys())
    writer = (
        collect_copies(copies).writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(lambda plays, batch: write_batch(count_revisions(plays), paths.results, batch))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_revisions_stream_until_caught_up(
    spark: SparkSession, landing_dir: str, paths: RevisionsPaths, max_files_per_trigger: int | None = None
) -> None:
    """Take every slice landed so far, going on from the checkpoint, then stop."""
    start_revisions_stream(spark, landing_dir, paths, max_files_per_trigger).awaitTermination()


def read_revisions(spark: SparkSession, paths: RevisionsPaths) -> DataFrame:
    """One row per play: its landings, how many of them changed its content, the fields that changed, and
    when that last happened."""
    last = last_complete_batch(spark, paths.results)
    if last is None:
        raise FileNotFoundError(f"no batch has been completed under {paths.root}")
    newest = F.max_by(F.struct("landings", "revisions", "revised_fields", "last_revised"), "batch").alias("newest")
    return (
        spark.read.schema(RESULT).parquet(paths.results).filter(F.col("batch") <= last).groupBy(*KEY_COLUMNS).agg(newest)
        .select(*KEY_COLUMNS, "newest.landings", "newest.revisions", "newest.revised_fields", F.timestamp_micros("newest.last_revised").alias("last_revised_at"))
    )
