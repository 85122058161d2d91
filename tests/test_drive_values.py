"""Expected points of situations on a hand-solved chain, and against repeated averaging over the feed."""

from __future__ import annotations

import pytest

from downfield.operators.drive_values import drive_state_values, drive_steps
from downfield.operators.plays import clean_plays
from downfield.plans import queries
from downfield.sources.tables import read_table
from helpers import feed, play


def _drive(name, *plays):
    """A made-up drive from (down, distance, yards to the goal) and the type of the scoring play, if any."""
    return [
        play(1, f"{name}{n}", "A", down, distance, 1, scoring=kind is not None, playType=kind or "Rush", driveId=name, playNumber=n, yardsToGoal=to_goal)
        for n, (down, distance, to_goal, kind) in enumerate(plays)
    ]


def test_values_of_a_hand_solved_chain(spark):
    """From first and 10 at midfield, x, two drives in three go on to second and 2, y: x = 2/3 y + 1/3 * 0. There, one
    play scores six, one goes back to x, and one ends in a return touchdown for the others: y = (6 + x - 6) / 3."""
    x, y = (1, 10, 50, None), (2, 2, 42, None)
    rows = [
        *_drive("a", x, (*y[:3], "Rushing Touchdown")),
        *_drive("b", x, y, x),
        *_drive("c", (*y[:3], "Interception Return Touchdown")),
        *_drive("d", (4, 5, 20, "Field Goal Good")), *_drive("e", (4, 5, 11, "Field Goal Missed")), *_drive("f", (4, 4, 20, None)),
        *_drive("skipped", (0, 10, 50, None), (1, 0, 50, None), (1, 10, 100, None), (1, 10, None, None), (None, None, 50, None)),
        play(1, "no drive", "A", 1, 10, 1, yardsToGoal=50),
    ]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in drive_state_values(clean_plays(feed(spark, rows))).collect()}
    assert got == {
        (1, "long", 5): (3, pytest.approx(0.0)),
        (2, "short", 5): (3, pytest.approx(0.0)),
        (4, "medium", 2): (3, pytest.approx(1.0)),
    }
    more = [*_drive("g", x, (*y[:3], "Passing Touchdown"))]
    got = {tuple(r)[:3]: r[4] for r in drive_state_values(clean_plays(feed(spark, rows + more))).collect()}
    # Now x = 3/4 y and y = (6 + x - 6 + 6) / 4.
    assert (got[1, "long", 5], got[2, "short", 5]) == (pytest.approx(18 / 13), pytest.approx(24 / 13))


def test_a_drive_goes_on_anew_after_a_score(spark):
    rows = _drive("a", (1, 10, 50, "Safety"), (1, 10, 30, None), (2, 5, 25, None))
    got = drive_steps(clean_plays(feed(spark, rows))).collect()
    assert {(r["down"], r["zone"]): r["following"] and tuple(r["following"]) for r in got} == {
        (1, 5): None, (1, 3): (2, "medium", 3), (2, 3): None,
    }
    assert [r["points"] for r in got] == [0, 0, 0]


def test_values_of_the_feed_solve_their_equations(spark, sf001):
    steps = drive_steps(clean_plays(read_table(spark, sf001, "play_feed"))).collect()
    values = {tuple(r)[:3]: r for r in queries.drive_state_values(spark, sf001).collect()}
    sums = dict.fromkeys(values, 0.0)
    for r in steps:
        sums[tuple(r)[:3]] += r["points"] if r["following"] is None else values[tuple(r["following"])]["expected_points"]
    assert sum(r["plays"] for r in values.values()) == len(steps) > 1000
    assert all(abs(sums[s] / r["plays"] - r["expected_points"]) < 1e-9 for s, r in values.items())
