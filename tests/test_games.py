"""Game results and team strength on hand-worked games, and against a dense solution."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from downfield.operators.games import game_results, team_strength
from downfield.operators.plays import clean_plays
from downfield.plans import queries
from helpers import feed, play

RESULTS = "season int, home string, away string, winner string"


def test_results_of_hand_worked_games(spark):
    """Made-up plays: the score is the greatest shown, most plays name the teams and the week, and ties go to the
    lowest."""
    rows = [
        play(1, 1, "A", 1, 10, 5, offenseScore=0, defenseScore=0, period=1),
        play(1, 2, "B", 1, 10, 5, offenseScore=7, defenseScore=3, period=5),
        play(1, 3, "A", 1, 10, 5, offenseScore=10, defenseScore=None, period=None, week=9),
        play(2, 1, "A", 1, 10, 5, offenseScore=3, defenseScore=3, week=4),
        play(2, 2, "A", 1, 10, 5, offenseScore=3, defenseScore=3, week=3),
        play(3, 1, "A", 1, 10, 5, offenseScore=3),
        play(4, 1, None, 1, 10, 5, home=None, away=None),
        play(5, 1, "A", 1, 10, 5, offenseScore=0, defenseScore=2, home="B", away="A"),
        play(5, 2, "A", 1, 10, 5, offenseScore=0, defenseScore=2, home="a", away="A"),
    ]
    got = game_results(clean_plays(feed(spark, rows))).collect()
    assert sorted(map(tuple, got)) == [
        (1, 2024, 1, "A", "B", 10, 7, "A", 5),
        (2, 2024, 3, "A", "B", 3, 3, None, None),
        (3, 2024, 1, "A", "B", 3, None, None, None),
        (4, 2024, 1, None, None, None, None, None, None),
        (5, 2024, 1, "B", "A", 2, 0, "B", None),
    ]


def _dense(games):
    """Strengths of one season from all equations at once."""
    teams = sorted({t for home, away, winner in games if winner for t in (home, away)})
    place, n = {t: i for i, t in enumerate(teams)}, len(teams)
    beaten = [(winner, away if winner == home else home) for home, away, winner in games if winner]
    losses, matrix = Counter(loser for _, loser in beaten), np.zeros((n, n))
    for winner, loser in beaten:
        matrix[place[winner], place[loser]] += 1 / losses[loser]
    for team in teams:
        if not losses[team]:
            matrix[:, place[team]] += 1 / n
    values = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15))
    return dict(zip(teams, values, strict=True))


def test_strength_of_three_teams(spark):
    """A beats B twice and B beats C; nobody beats A, whose strength goes to all."""
    games = [("A", "B", "A"), ("B", "A", "A"), ("C", "B", "B"), ("D", "E", None)]
    got = {r["team"]: r for r in team_strength(spark.createDataFrame([(1, *g) for g in games], RESULTS)).collect()}
    assert {t: (r["wins"], r["losses"], r["rank"]) for t, r in got.items()} == {"A": (2, 0, 1), "B": (1, 2, 2), "C": (0, 1, 3)}
    c = 3 / (1 + 1.85 + 1 + 0.85 * 1.85)
    assert [got[t]["strength"] for t in "CBA"] == pytest.approx([c, 1.85 * c, (1 + 0.85 * 1.85) * c], rel=1e-7)


def test_strengths_are_those_of_a_dense_solution(spark):
    draw = np.random.default_rng(4)
    circle = [(7, f"t{i}", f"t{(i + 1) % 9}", f"t{i}") for i in range(9)]  # no team is stronger than another
    games = [(8, *(pair := [f"t{i}" for i in draw.choice(40, 2, False)]), pair[int(draw.integers(2))]) for _ in range(200)]
    got = {}
    for row in team_strength(spark.createDataFrame(circle + games, RESULTS)).collect():
        got.setdefault(row["season"], {})[row["team"]] = row
    assert {r["rank"] for r in got[7].values()} == {1}
    for season, rows in (7, circle), (8, games):
        expected = _dense([g[1:] for g in rows])
        assert {t: r["strength"] for t, r in got[season].items()} == pytest.approx(expected, rel=1e-7)
        assert all(got[season][t]["rank"] == 1 + sum(o > s + 1e-5 for o in expected.values()) for t, s in expected.items())


def test_rounds_of_strength_send_no_table_through_the_driver(spark, monkeypatch):
    """Made-up results; the first two checkpoints hold the teams and their games, the others are rounds."""
    results, plans = spark.createDataFrame([(1, "A", "B", "A"), (1, "B", "C", "B"), (1, "A", "C", "C")], RESULTS), []
    checkpoint = type(results).checkpoint

    def noted(table):
        done = checkpoint(table)
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return done

    monkeypatch.setattr(type(results), "checkpoint", noted)
    team_strength(results, precision=10.0)
    assert len(plans) > 2
    assert all("SortMergeJoin" in plan and "Broadcast" not in plan for plan in plans[2:])


def test_strengths_of_the_feed_average_one(spark, sf001):
    strengths = queries.team_strength(spark, sf001).toPandas()
    assert np.allclose(strengths.groupby("season")["strength"].mean(), 1)
    assert strengths["strength"].min() > 0
    assert team_strength(spark.createDataFrame([], RESULTS)).count() == 0
