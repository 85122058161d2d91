"""Batch jobs: conversion to a partitioned plays table, one-season re-conversion, the stats
table, the end-to-end refresh, and plan properties of reads from the written tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from downfield.operators.plays import clean_plays
from downfield.operators.stats import team_game_stats
from downfield.plans import jobs
from downfield.plans.jobs import StageError
from downfield.schema import SOURCE_FIELDS
from downfield.sources.sinks import read_game_stats, read_plays
from downfield.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_convert_writes_clean_plays(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "play_feed")
    res = jobs.convert_raw_plays(feed, str(tmp_path / "plays"), str(tmp_path / "q"))
    written = read_plays(spark, res.plays_path)
    assert res.rows_written == written.count() == clean_plays(feed).count()
    assert res.quarantined == feed.filter("gameId is null or id is null").count()
    assert written.exceptAll(clean_plays(feed)).count() == 0
    assert sorted(p.name.split("=")[0] for p in (tmp_path / "plays").iterdir() if p.is_dir())[0] == "season"
    pruned = read_plays(spark, res.plays_path).filter("season = 2023 and week = 2")
    assert "PartitionFilters: [isnotnull(season" in _plan(pruned)


def test_reconvert_keeps_other_seasons(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "play_feed")
    path = str(tmp_path / "plays")
    jobs.convert_raw_plays(feed, path, str(tmp_path / "q"))
    before = read_plays(spark, path).filter("season <> 2023").collect()
    stale = feed.filter("year = 2023").withColumn("ppa", F.lit(9.0))
    jobs.convert_raw_plays(feed.filter("year <> 2023").unionByName(stale), path, str(tmp_path / "q2"))
    jobs.reconvert_season(feed, 2023, path, str(tmp_path / "q3"))
    after = read_plays(spark, path)
    assert sorted(after.filter("season <> 2023").collect()) == sorted(before)
    assert after.exceptAll(clean_plays(feed)).count() == 0 and clean_plays(feed).exceptAll(after).count() == 0


def test_refresh_and_stats_table(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "play_feed")
    res = jobs.refresh_stats(spark, feed, str(tmp_path))
    stats = read_game_stats(spark, res.stats_path)
    assert res.team_game_rows == stats.count() == team_game_stats(clean_plays(feed)).count()
    summary = jobs.refresh_summary(spark, res).collect()[0]
    assert summary["plays_written"] == res.plays_written and summary["team_game_rows"] == res.team_game_rows
    filtered = read_game_stats(spark, res.stats_path).filter("team = 'X' and season = 2022")
    assert "PushedFilters: [IsNotNull(team), IsNotNull(season), EqualTo(team,X), EqualTo(season,2022)]" in _plan(filtered)
    reports = jobs.run_reports(spark, res.stats_path, season=2022)
    assert set(reports) == set(jobs.REPORT_NAMES)
    assert "TakeOrderedAndProject" in _plan(reports["top_games"])
    assert {r["season"] for r in reports["season_trends"].collect()} == {2022}


def test_failing_stage_stops_the_refresh(spark, tmp_path):
    # A made-up feed whose week cannot be cast makes the conversion fail under ANSI mode.
    bad = spark.range(3).select(
        F.col("id").alias("gameId"), F.col("id").cast("string").alias("id"),
        F.lit(2024).alias("year"), F.lit("not a week").alias("week"),
        F.lit("A").alias("team_key"), F.current_timestamp().alias("landed_at"),
    )
    for name, dtype in SOURCE_FIELDS:
        if name not in bad.columns:
            bad = bad.withColumn(name, F.lit(None).cast(dtype))
    with pytest.raises(StageError) as info:
        jobs.refresh_stats(spark, bad, str(tmp_path))
    assert info.value.stage == "convert"
    assert not (tmp_path / "stats").exists()
