"""Sketch estimates against exact answers, ratings against a dense least-norm solve, and the
ppa model against its baseline."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from downfield.operators import ratings
from downfield.operators.plays import clean_plays, is_scrimmage
from downfield.operators.ppa_model import down_mean_baseline, expected_points_model, mean_absolute_error
from downfield.operators.ratings import solve_season
from downfield.plans import queries
from downfield.sources.tables import read_table
from helpers import feed, play


def test_distinct_estimates_within_five_percent(spark, sf001):
    feed = read_table(spark, sf001, "play_feed")
    est = queries.approx_distinct_games(spark, sf001).toPandas().set_index("year")
    exact = feed.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("gameId").alias("g"),
        F.count_distinct(F.when(F.col("gameId").isNotNull() & F.col("id").isNotNull(), F.struct("gameId", "id"))).alias("p"),
    ).toPandas().set_index("year")
    for y, row in exact.iterrows():
        assert est.loc[y, "raw_rows"] == row["rows"]
        assert abs(est.loc[y, "games_est"] / row["g"] - 1) <= 0.05
        assert abs(est.loc[y, "plays_est"] / row["p"] - 1) <= 0.05


def test_quantiles_within_rank_bound(spark, sf001):
    got = queries.approx_yards_gained_quantiles(spark, sf001).toPandas()
    plays = clean_plays(read_table(spark, sf001, "play_feed")).filter(is_scrimmage() & F.col("yardsGained").isNotNull())
    pdf = plays.select(F.col("offense").alias("team"), "season", "yardsGained").toPandas()
    assert len(got) == pdf.groupby(["team", "season"], dropna=False).ngroups
    for (team, season), g in pdf.groupby(["team", "season"], dropna=False):
        vals = np.sort(g["yardsGained"].to_numpy())
        n = len(vals)
        row = got[(got.team.isna() if pd.isna(team) else got.team == team) & (got.season == season)].iloc[0]
        assert row["plays"] == n
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            lo = np.searchsorted(vals, row[col], "left") + 1
            hi = np.searchsorted(vals, row[col], "right")
            target = math.ceil(q * n)
            assert lo <= hi
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_ratings_match_dense_least_norm_solution():
    rng = np.random.default_rng(7)
    teams = [f"T{i}" for i in range(9)]
    rows = []
    for _ in range(60):
        a, b = rng.choice(6, 2, replace=False)  # teams T0-T5 form one schedule
        rows.append((teams[a], teams[b], float(rng.normal(5, 2))))
    rows += [("T6", "T7", 3.0), ("T7", "T6", 4.5), ("T8", "T6", 6.0)]  # a separate group
    df = pd.DataFrame(rows, columns=["team", "opponent", "y"])
    mu = df.y.mean()
    pairs = df.groupby(["team", "opponent"]).agg(n=("y", "size"), y_sum=("y", "sum")).reset_index()
    pairs["season"] = 2024
    pairs["mu"] = mu
    got = solve_season(pairs).set_index("team")
    names = sorted(set(df.team) | set(df.opponent))
    k = len(names)
    A = np.zeros((len(df), 2 * k))
    for i, (t, o) in enumerate(zip(df.team, df.opponent)):
        A[i, names.index(t)] = 1
        A[i, k + names.index(o)] = -1
    x = np.linalg.pinv(A) @ (df.y.to_numpy() - mu)
    for i, name in enumerate(names):
        assert abs(got.loc[name, "off_rating"] - x[i]) < 1e-9
        assert abs(got.loc[name, "def_rating"] - x[k + i]) < 1e-9


def test_ppa_model_beats_down_baseline(spark, sf001):
    scored = queries.expected_points_model(spark, sf001)
    model = mean_absolute_error(scored).collect()[0]
    base = mean_absolute_error(down_mean_baseline(clean_plays(read_table(spark, sf001, "play_feed")))).collect()[0]
    assert model["rows"] == base["rows"]
    assert model["mae"] <= 0.98 * base["mae"]
    assert scored.filter(F.col("gameId") % 5 != 0).count() == 0


def test_ratings_that_do_not_converge_raise(monkeypatch):
    monkeypatch.setattr(ratings, "CG_MAX_ITERATIONS", 1)
    pairs = pd.DataFrame(
        {"season": 2024, "mu": 5.0, "team": ["A", "B", "C", "A"], "opponent": ["B", "C", "A", "C"], "n": [1, 2, 1, 3], "y_sum": [9.0, 4.0, 6.0, 11.0]}
    )
    with pytest.raises(ArithmeticError):
        solve_season(pairs)


def test_held_out_plays_without_any_to_train_on_get_no_points(spark):
    rows = [play(5, i, "A", 1, 10, 3, ppa=0.5, yardsToGoal=50, period=1, playType="Rush") for i in range(3)]  # game 5 is held out
    assert [r["predicted"] for r in expected_points_model(clean_plays(feed(spark, rows))).collect()] == [0.0] * 3
    assert expected_points_model(clean_plays(feed(spark, []))).count() == 0
