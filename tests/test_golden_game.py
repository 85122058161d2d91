"""The rollup on one hand-worked game covering every threshold and null rule.

Game 1, season 2024, week 1: team A is home, B away. All plays are made up for the test.
"""

from __future__ import annotations


from downfield.operators.plays import clean_plays, tag_plays
from downfield.operators.reports import third_down_by_team
from downfield.operators.stats import team_game_stats
from helpers import feed, play

GOLDEN = [
    play(1, 1, "A", 1, 10, 5, ppa=0.5),
    play(1, 2, "A", 1, 10, 4, ppa=-0.25),
    play(1, 3, "A", 2, 10, 7, ppa=0.25),
    play(1, 4, "A", 2, 10, 6),
    play(1, 5, "A", 3, 4, 4, ppa=1.0),
    play(1, 6, "A", 3, 8, None),
    play(1, 7, "A", 4, 1, 20, scoring=True, ppa=3.0),
    play(1, 8, "A", 0, 0, 19),
    play(1, 9, "A", None, None, 65, scoring=True),
    play(1, 10, "B", 1, 10, -3),
    play(1, 11, "B", 2, None, 30, ppa=2.0),
]


def _stats(spark, rows):
    out = team_game_stats(clean_plays(feed(spark, rows))).collect()
    return {r["team"]: r.asDict() for r in out}


def test_golden_game_rows(spark):
    got = _stats(spark, GOLDEN)
    a, b = got["A"], got["B"]
    assert (a["is_home"], a["plays"], a["total_yards"], a["yards_per_play"]) == (True, 8, 65, 8.125)
    assert (a["success_rate"], a["third_down_attempts"], a["third_down_conv"], a["third_down_pct"]) == (0.5, 2, 1, 0.5)
    assert (a["big_plays"], a["big_play_pct"], a["scoring_plays"], a["avg_ppa"]) == (1, 0.125, 1, 0.9)
    assert (b["is_home"], b["plays"], b["total_yards"], b["yards_per_play"]) == (False, 1, -3, -3.0)
    assert (b["success_rate"], b["third_down_attempts"], b["third_down_conv"], b["third_down_pct"]) == (0.0, 0, 0, None)
    assert (b["big_plays"], b["big_play_pct"], b["scoring_plays"], b["avg_ppa"]) == (0, 0.0, 0, None)


def test_flags_per_play(spark):
    tagged = {r["id"]: r for r in tag_plays(clean_plays(feed(spark, GOLDEN))).collect()}
    assert set(tagged) == {"1", "2", "3", "4", "5", "6", "7", "8", "10"}
    assert [tagged[i]["is_success"] for i in ["1", "2", "3", "4", "5", "6", "7", "8", "10"]] == [
        True, False, True, False, True, False, True, False, False
    ]
    six = tagged["6"]
    assert six["is_third_down"] is True and six["is_third_down_conversion"] is None and six["is_big_play"] is None
    assert tagged["7"]["is_big_play"] is True and tagged["8"]["is_big_play"] is False


def test_null_gain_alone_gives_null_measures(spark):
    a = _stats(spark, [GOLDEN[5]])["A"]
    assert (a["plays"], a["third_down_attempts"], a["success_rate"], a["scoring_plays"]) == (1, 1, 0.0, 0)
    for col in ["total_yards", "yards_per_play", "third_down_conv", "third_down_pct", "big_plays", "big_play_pct", "avg_ppa"]:
        assert a[col] is None, col


def test_null_home_gives_null_is_home(spark):
    rows = [play(2, 1, "A", 1, 10, 3, home=None, away="B")]
    rows[0]["defense"] = "B"
    got = team_game_stats(clean_plays(feed(spark, rows))).collect()
    assert len(got) == 1 and got[0]["is_home"] is None


def test_third_down_mean_is_not_pooled(spark):
    rows = [play(3, 1, "A", 3, 5, 5)]
    rows += [play(4, i, "A", 3, 5, 6 if i == 0 else 1) for i in range(9)]
    stats = team_game_stats(clean_plays(feed(spark, rows)))
    out = third_down_by_team(stats).collect()
    assert out[0]["avg_3rd_pct"] == 0.556
    assert (out[0]["total_conversions"], out[0]["total_attempts"], out[0]["games"]) == (2, 10, 2)


def test_ratio_rounds_half_away_from_zero(spark):
    rows = [play(5, i, "A", 1, 10, 5 if i < 3 else 4) for i in range(80)]
    # 3 * 5 + 77 * 4 = 323 yards on 80 plays: 4.0375 rounds up to 4.038.
    a = _stats(spark, rows)["A"]
    assert (a["total_yards"], a["plays"], a["yards_per_play"]) == (323, 80, 4.038)


def test_doubling_a_game_doubles_counts_and_keeps_rates(spark):
    once = _stats(spark, GOLDEN)
    copies = GOLDEN + [dict(r, id=r["id"] + "x") for r in GOLDEN]
    twice = _stats(spark, copies)
    for team in ["A", "B"]:
        for c in ["plays", "third_down_attempts", "scoring_plays"]:
            assert twice[team][c] == 2 * once[team][c]
        for c in ["yards_per_play", "success_rate", "third_down_pct", "big_play_pct", "avg_ppa"]:
            assert twice[team][c] == once[team][c]


def test_rollup_plan_has_no_python_udf(spark):
    plan = team_game_stats(clean_plays(feed(spark, GOLDEN)))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan
