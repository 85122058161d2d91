"""Downloader runs and scoring runs on hand-worked tables, and against plain passes over the given ones."""

from __future__ import annotations

import datetime as dt

from downfield.operators.fetch_runs import fetch_runs
from downfield.operators.games import game_results
from downfield.operators.plays import clean_plays
from downfield.operators.scoring_runs import scoring_runs
from downfield.plans import queries
from downfield.schema import FETCH_LOG_SCHEMA
from downfield.sources.tables import read_table
from downfield.streaming.log_stream import read_log, start_log_stream
from helpers import feed, play

T0 = dt.datetime(2024, 9, 2, 5)


def _at(hours, seconds=0):
    return T0 + dt.timedelta(hours=hours, seconds=seconds)


# Made-up log: a pause of exactly six hours goes on with the run, one of a second more ends it.
LOG = [
    (1, 2024, 1, "A", 1, 503, None, _at(0), "busy"),
    (2, 2024, 1, "A", 2, 200, 90, _at(6), None),
    (2, 2024, 1, "A", 2, 200, 90, _at(6), None),
    (3, 2024, 1, "B", 1, 200, 0, _at(6), None),
    (4, 2024, 1, "a", 1, 404, None, _at(7), "none"),
    (5, 2024, 1, "A", 1, None, None, _at(13, 1), "timeout"),
    (6, 2024, 2, "A", 1, 429, None, _at(40), "wait"),
    (7, 2024, 2, "A", 2, 200, 80, _at(40), None),
]
RUNS = [
    (_at(0), _at(7), 4, 1, 3, 1, 2, 0, 90),
    (_at(13, 1), _at(13, 1), 1, 0, 1, 0, 0, 1, 0),
    (_at(40), _at(40), 2, 1, 1, 1, 0, 0, 80),
]


def test_runs_of_a_hand_worked_log(spark):
    log = spark.createDataFrame(LOG[::-1], FETCH_LOG_SCHEMA)
    assert sorted(map(tuple, fetch_runs(log).collect())) == RUNS
    assert fetch_runs(log, dt.timedelta(days=9)).count() == 1
    assert fetch_runs(log, dt.timedelta(seconds=1)).count() == 5
    assert fetch_runs(log.limit(0)).count() == 0


def test_the_log_read_as_a_stream_has_the_same_runs(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "log")
    for rows in (LOG[5:], LOG[:3], LOG[2:5]):  # out of order and with a repeated row, each after a restart
        spark.createDataFrame(rows, FETCH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_log_stream(spark, landing, root).awaitTermination()
    assert sorted(map(tuple, fetch_runs(read_log(spark, root)).collect())) == RUNS


def test_runs_of_the_whole_log(spark, sf001):
    attempts = {r["attempt_id"]: r for r in read_table(spark, sf001, "fetch_attempts").collect()}
    in_order = sorted(attempts.values(), key=lambda r: r["attempted_at"])
    runs = [[in_order[0]]]
    for before, row in zip(in_order, in_order[1:]):
        if row["attempted_at"] - before["attempted_at"] > dt.timedelta(hours=6):
            runs.append([])
        runs[-1].append(row)
    got = sorted(map(tuple, queries.fetch_runs(spark, sf001).collect()))
    assert [r[:3] for r in got] == [(run[0]["attempted_at"], run[-1]["attempted_at"], len(run)) for run in runs]
    assert [r[4] for r in got] == [len({(r["year"], r["week"], r["team"]) for r in run}) for run in runs]
    assert all(r[4] == sum(r[5:8]) for r in got)


def _game(gid, *shown, **extra):
    """A made-up game of A at home against B, from the (offense, its score, the other's) that its plays show."""
    return [
        play(gid, i, team, 1, 10, 1, offenseScore=own, defenseScore=other, driveNumber=i // 3, playNumber=i, period=1, **extra)
        for i, (team, own, other) in enumerate(shown)
    ]


def test_scoring_runs_of_hand_worked_games(spark):
    rows = [
        # 7 for A, then 3 and 7 for B, a lower score that is shown by mistake, and 7 for A.
        *_game(1, ("A", 7, 0), ("B", 3, 7), ("B", None, None), ("A", 0, 10), ("B", 10, 7), ("A", 14, 10)),
        # Both have 7 points: the earlier run counts. In overtime both scores rise at once.
        *_game(2, ("B", 0, 7), ("B", 7, 7), ("A", 10, 10), ("A", 13, 10)),
        *_game(3, ("A", 0, 0), ("B", 0, 0)),
        *_game(4, ("A", 7, 0), home="A", away="A"),
        *_game(5, ("A", 3, 0), ("A", 3, 0), ("C", 50, 0)),
        play(1, "unplaced", "A", 1, 10, 1, offenseScore=99, defenseScore=0),
    ]
    plays = clean_plays(feed(spark, rows))
    got = sorted(map(tuple, scoring_runs(plays, game_results(plays)).collect()))
    assert got == [
        (1, 2024, 1, "B", "A", 10, 2, 0, 7),
        (2, 2024, 1, "A", "B", 7, 1, 0, 0),
        (5, 2024, 1, "A", "B", 3, 1, 0, 0),
    ]


def test_scoring_runs_of_the_feed(spark, sf001):
    games = {r["gameId"]: r for r in queries.game_results(spark, sf001).collect()}
    plays = clean_plays(read_table(spark, sf001, "play_feed")).filter("driveNumber IS NOT NULL AND playNumber IS NOT NULL")
    shown = {}
    for r in sorted(plays.collect(), key=lambda r: (r["driveNumber"], r["playNumber"], r["id"])):
        game = games[r["gameId"]]
        if game["home"] != game["away"] and {r["offense"], r["defense"]} == {game["home"], game["away"]}:
            shown.setdefault(r["gameId"], []).append({r["offense"]: r["offenseScore"], r["defense"]: r["defenseScore"]})
    expected = {}
    for gid, steps in shown.items():
        score, run, best = dict.fromkeys(steps[0], 0), None, None
        for step in steps:
            new = {team: max(score[team], step[team] or 0) for team in score}
            rising = [team for team in score if new[team] > score[team]]
            if len(rising) == 2:
                run = None
            elif rising:
                team, = rising
                if not run or run[0] != team:
                    run = [team, 0, 0, score[team]]
                run[1:3] = run[1] + new[team] - score[team], run[2] + 1
                if not best or run[1] > best[1]:
                    best = list(run)
            score = new
        if best:
            expected[gid] = tuple(best)
    got = {r["gameId"]: (r["team"], r["points"], r["scores"], r["team_score_before"]) for r in queries.scoring_runs(spark, sf001).collect()}
    assert got == expected and len(got) > 50
