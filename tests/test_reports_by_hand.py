"""Reports, samples and quality checks on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from downfield.operators import reports
from downfield.operators.plays import clean_plays, filter_plays
from downfield.operators.stats import filter_game_stats, order_game_stats
from downfield.schema import GAME_STATS_SCHEMA
from downfield.sources.sinks import write_game_stats
from helpers import feed, play

# Two games tie at 6 yards a play, two team-seasons tie in big plays, D has one long play, and a row has no team.
GAMES = [
    (1, 2023, 1, "A", "B", True, 50, 300, 6.0, 0.5, 10, 5, 0.5, 4, 0.08, 3, 0.1),
    (2, 2023, 2, "A", "C", False, 40, 201, 5.025, 0.425, 8, 2, 0.25, 2, 0.05, 1, None),
    (1, 2023, 1, "B", "A", False, 200, 1000, 5.0, 0.4, 0, 0, None, 13, 0.065, 2, -0.05),
    (3, 2024, 1, "A", "B", None, 10, 60, 6.0, 0.333, 3, 1, 0.333, 1, 0.1, 0, 0.0001),
    (4, 2024, 1, "D", "A", True, 1, 80, 80.0, 1.0, 0, 0, None, 1, 1.0, 1, None),
    (5, 2024, 2, None, "A", None, 5, None, None, 0.0, 1, None, None, None, None, 0, None),
]


@pytest.fixture(scope="module")
def stats(spark):
    return spark.createDataFrame(GAMES[::-1], GAME_STATS_SCHEMA)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_team_season_offense(stats):
    assert _rows(reports.team_season_offense(stats)) == [
        ("A", 2023, 5.51, 0.463, 0.375, 0.1, 2),
        ("B", 2023, 5.0, 0.4, None, -0.05, 1),
        ("D", 2024, 80.0, 1.0, None, None, 1),
        ("A", 2024, 6.0, 0.333, 0.333, 0.0001, 1),
        (None, 2024, None, 0.0, None, None, 1),
    ]


def test_season_trends(stats):
    assert _rows(reports.season_trends(stats)) == [(2023, 5.34, 0.442, 0.375, 0.025, 290), (2024, 43.0, 0.444, 0.333, 0.0001, 16)]


def test_top_games_break_ties_by_game(stats):
    assert _rows(reports.top_games(stats, k=3)) == [
        (4, "D", "A", 2024, 1, 80.0, 80, 1, None),
        (1, "A", "B", 2023, 1, 6.0, 300, 50, 0.1),
        (3, "A", "B", 2024, 1, 6.0, 60, 10, 0.0001),
    ]


def test_home_away_split(stats):
    assert _rows(reports.home_away_split(stats)) == [
        (True, 43.0, 0.75, 0.5, 0.1, 2),
        (False, 5.01, 0.413, 0.25, -0.05, 2),
        (None, 6.0, 0.167, 0.333, 0.0001, 2),
    ]


def test_big_play_leaders_break_ties_by_team(stats):
    leaders = [("D", 2024, 1.0, 1, 1), ("A", 2024, 0.1, 1, 1), ("A", 2023, 0.065, 6, 2), ("B", 2023, 0.065, 13, 1), (None, 2024, None, None, 1)]
    assert _rows(reports.big_play_leaders(stats)) == leaders
    assert _rows(reports.big_play_leaders(stats, k=3)) == leaders[:3]


def test_league_averages(stats):
    assert _rows(reports.league_averages(stats)) == [(20.41, 0.443, 0.361, 0.259, 0.0167)]


def test_filters_narrow_every_report(stats):
    assert _rows(reports.league_averages(filter_game_stats(stats, team="A", season=2023))) == [(5.51, 0.463, 0.375, 0.065, 0.1)]
    assert [r[0] for r in _rows(reports.top_games(filter_game_stats(stats, team="A")))] == [1, 3, 2]
    assert _rows(reports.season_trends(filter_game_stats(stats, season=2024)))[0][5] == 16
    assert _rows(filter_game_stats(stats, team="a")) == []


def test_plays_of_a_season_and_week(spark):
    places = {"1": (2023, 1), "2": (2023, 2), "3": (2024, 1), "4": (2024, None)}
    plays = clean_plays(feed(spark, [play(1, i, "A", 1, 10, 1, year=year, week=week) for i, (year, week) in places.items()]))

    def ids(**wanted):
        return {r["id"] for r in filter_plays(plays, **wanted).collect()}

    assert (ids(), ids(season=2023), ids(week=1), ids(season=2024, week=1), ids(season=2022)) == (
        {"1", "2", "3", "4"}, {"1", "2"}, {"1", "3"}, {"3"}, set(),
    )


def test_the_written_stats_table_is_in_order(stats, tmp_path):
    assert write_game_stats(order_game_stats(stats.repartition(5)), str(tmp_path / "stats")) == 6
    files = sorted((tmp_path / "stats").glob("part-*.parquet"))
    written = [tuple(row.values()) for file in files for row in pq.read_table(file, columns=["season", "week", "team", "gameId"]).to_pylist()]
    assert written == [
        (2023, 1, "A", 1), (2023, 1, "B", 1), (2023, 2, "A", 2), (2024, 1, "A", 3), (2024, 1, "D", 4), (2024, 2, None, 5),
    ]
