"""Loading new slices: land their files, then bring the plays and stats tables up to date.

The landed files are all that a load leaves behind for the next one. Landing skips slices that are stored, and
the tables are made from the feed and all landed files together, replacing what was there. So a load that was
stopped at any point is made good by the next one, and one without new slices changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from downfield.plans.jobs import RefreshResult, refresh_stats, stage
from downfield.sources.payloads import list_raw_store, read_slice_files, slice_file_plays, store_slice_files


@dataclass(frozen=True)
class LoadResult:
    slices_landed: int
    tables: RefreshResult


def load_new_slices(
    spark: SparkSession, feed: DataFrame, payloads: DataFrame, stored: DataFrame, raw_root: str, tables_dir: str
) -> LoadResult:
    """Land the captured slices that are neither in ``stored`` nor under ``raw_root``, then write the plays,
    quarantine and stats tables under ``tables_dir`` from ``feed`` and all slices under ``raw_root``. An error
    names the stage that failed, and no later stage runs."""
    with stage("land"):
        here = list_raw_store(spark, raw_root).select("path")
        before = here.count()
        store_slice_files(payloads, stored.select("path").unionByName(here), raw_root)
        landed = list_raw_store(spark, raw_root).count() - before
    slices = slice_file_plays(read_slice_files(spark, raw_root))
    return LoadResult(landed, refresh_stats(spark, feed.select(*slices.columns).unionByName(slices), tables_dir))
