"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from downfield.operators.plays import latest_copies
from downfield.operators.stats import team_game_stats
from downfield.plans import jobs, queries
from downfield.sources.sinks import read_plays
from downfield.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_schemas(df) -> list[str]:
    text = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("ReadSchema: ")[1].split("]")[0] for line in text.splitlines() if "ReadSchema: " in line]


def test_dedupe_cuts_copies_before_the_shuffle(spark, sf001):
    plan = _plan(latest_copies(read_table(spark, sf001, "play_feed")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    partial = plan.index("Partial")
    exchange = plan.index("Exchange hashpartitioning(gameId")
    assert exchange < partial, "the partial limit sits below (before) the shuffle in the plan tree"


def test_stats_from_written_plays_read_only_needed_columns(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "play_feed")
    res = jobs.convert_raw_plays(feed, str(tmp_path / "plays"), str(tmp_path / "q"))
    stats = team_game_stats(read_plays(spark, res.plays_path))
    schemas = _scan_schemas(stats)
    assert len(schemas) == 1
    assert "playText" not in schemas[0] and "wallclock" not in schemas[0] and "yardsGained" in schemas[0]


def test_reports_prune_the_stats_table(spark, sf0001, tmp_path):
    res = jobs.refresh_stats(spark, read_table(spark, sf0001, "play_feed"), str(tmp_path))
    reports = jobs.run_reports(spark, res.stats_path)
    schemas = _scan_schemas(reports["third_down_by_team"])
    assert schemas and "yards_per_play" not in schemas[0] and "third_down_pct" in schemas[0]
    assert "TakeOrderedAndProject" in _plan(reports["big_play_leaders"])


def _exchange_outputs(df) -> list[list[str]]:
    """Output column names of every shuffle in the physical plan (before adaptive re-planning)."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    found, stack = [], [plan]
    while stack:
        node = stack.pop()
        if "Exchange" in node.nodeName():
            out = node.output()
            found.append([out.apply(i).name() for i in range(out.size())])
        kids = node.children()
        stack.extend(kids.apply(i) for i in range(kids.size()))
    return found


def test_report_dedupe_neither_reads_nor_shuffles_the_text(spark, sf0001):
    report = queries.team_season_offense(spark, sf0001)
    dedupe = [cols for cols in _exchange_outputs(report) if "id" in cols and "gameId" in cols]
    assert dedupe and all("playText" not in cols for cols in dedupe)
    assert all("playText" not in schema for schema in _scan_schemas(report))
