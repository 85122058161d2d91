"""Drives, player totals, success thresholds, weekly ratings and win chances, on a few made-up plays."""

from __future__ import annotations

from helpers import feed, play
from pyspark.sql import functions as F

from downfield.operators.drives import drive_results
from downfield.operators.plays import clean_plays
from downfield.operators.players import player_season_stats
from downfield.operators.ratings import opponent_adjusted_ypp, team_week_ratings_drift
from downfield.operators.thresholds import calibrate_success_thresholds
from downfield.operators.win_model import win_probability_model
from downfield.plans import queries


def _plays(spark, rows):
    return clean_plays(feed(spark, rows))


def test_a_drive_starts_with_its_first_numbered_play(spark):
    drive = {"driveId": "d", "period": 1}
    rows = [
        play(1, "9", "A", 1, 10, 6, playNumber=1, yardsToGoal=75, playType="Rush", **drive),
        play(1, "10", "A", 2, 4, None, playNumber=2, yardsToGoal=69, playType="Pass", **drive),
        play(1, "1", "B", 3, 4, -2, playNumber=None, scoring=True, playType="Interception", **drive),
        play(1, "0", "A", None, None, 65, playNumber=0, playType="Kickoff", **drive),
        play(1, "11", "A", None, None, 65, driveId="kickoff only"),
    ]
    got = [r.asDict() for r in drive_results(_plays(spark, rows)).collect()]
    assert got == [{
        "gameId": 1, "driveId": "d", "season": 2024, "week": 1, "team": "A", "opponent": "B", "start_period": 1,
        "start_yards_to_goal": 75, "plays": 3, "yards": 4, "successes": 1, "scored": True, "last_play_type": "Interception",
    }]


def test_players_named_in_the_text(spark):
    texts = [  # made-up players
        ("  A.Ash  run for  5 yds", 5), ("A.Ash 12 Yd Run (B.Kick Kick)", 12), ("B.Birch pass complete to A.Ash for 7 yds", 7),
        ("A.Ash 30 Yd pass from B.Birch (B.Kick Kick)", 30), ("B.Birch pass incomplete to A.Ash", 0),
        ("B.Birch pass intercepted", None), ("a.ash Run for 5 yds", 5), ("B.Birch sacked", -4), ("C.Cedar run for 1 yd", None), (None, 3),
    ]
    rows = [play(1, i, "A", 1, 10, gained, playText=text) for i, (text, gained) in enumerate(texts)]
    got = {r["player"]: tuple(r)[3:] for r in player_season_stats(_plays(spark, rows)).collect()}
    assert got == {
        "A.Ash": (2, 17, 0, 0, 0, 2, 37),
        "B.Birch": (0, 0, 4, 2, 37, 0, 0),
        "C.Cedar": (1, 0, 0, 0, 0, 0, 0),
    }


def test_a_gain_of_seven_on_ten_meets_seven_tenths(spark):
    rows = [play(1, i, "A", 2, 10, g, ppa=p) for i, (g, p) in enumerate([(7, 1.0), (6, -1.0), (3, 0.5), (2, -0.5), (9, float("nan"))])]
    got = calibrate_success_thresholds(_plays(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(2, 4, 0.7, 0.75, 0.3, 0.75)]


def test_weekly_ratings_end_at_those_of_the_season(spark, sf001):
    stats = queries.build_team_game_stats(spark, sf001).persist()
    drift = team_week_ratings_drift(stats).toPandas()
    last = drift[drift.week == drift.groupby("season").week.transform("max")].set_index(["season", "team"])
    season = opponent_adjusted_ypp(stats).toPandas().set_index(["season", "team"])
    assert set(last.index) == set(season.index)
    assert (last.off_rating - season.off_rating).abs().max() < 1e-6
    assert (last.games_to_date == season.games_off.reindex(last.index)).all()
    for _, team in drift.sort_values("week").groupby(["season", "team"]):
        assert team.change.isna().tolist() == [True] + [False] * (len(team) - 1)
        assert (team.off_rating.diff() - team.change).abs().fillna(0).max() < 1e-9


def test_win_chances_of_held_out_games(spark, sf001):
    scored = queries.win_probability_model(spark, sf001).persist()
    assert scored.filter((F.col("gameId") % 5 != 0) | F.col("win_probability").isNull()).count() == 0
    error = scored.agg(F.avg(F.pow(F.col("win_probability") - F.col("won").cast("int"), 2))).first()[0]
    assert error <= 0.8 * 0.25


def test_win_chances_without_training_games_are_even(spark):
    rows = [play(5, i, o, 1, 10, 3, offenseScore=s, defenseScore=0, period=1, clock=(1, 2)) for i, (o, s) in enumerate([("A", 7), ("B", 0)])]
    got = {r["id"]: (r["won"], r["win_probability"]) for r in win_probability_model(_plays(spark, rows)).collect()}
    assert got == {"0": (True, 0.5), "1": (False, 0.5)}
