"""Opponent-adjusted yards-per-play ratings, fitted jointly per season.

Each team-game row says the offense gained ``y`` yards per play against a defense. With ``mu``
the season mean, ratings ``o`` (offense) and ``d`` (defense) minimise
``sum (y - mu - o[team] + d[opponent])^2``; among the minimisers the one of least norm is taken,
which makes it unique even when the schedule splits into separate groups of teams.

Spark reduces the rows to per-season sufficient statistics: for each (team, opponent) pair the
row count and the sum of ``y``, which also give ``mu``. Only these pair statistics reach the solver, one season per
group, so its input grows with the number of distinct pairings, not with plays or games. The
solver runs conjugate gradients on the sparse normal equations (memory linear in the pairs),
starting from zero, and finally removes any component along the null space (one direction per
connected group of teams), which yields the least-norm solution.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The per-season solver runs in executor Python workers; ship this module's code with the task
# so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Conjugate gradients stop at this residual norm, relative to the right-hand side. Rounding may keep them
# just above it, so after the last iteration a residual up to the second limit is accepted.
CG_TOLERANCE = 1e-13
CG_ACCEPTED = 1e-10
CG_MAX_ITERATIONS = 100_000

RATINGS_SCHEMA = "season int, team string, off_rating double, def_rating double, games_off long, games_def long"


def pair_statistics(stats: DataFrame, *by: str) -> DataFrame:
    """Per group (a season, or what ``by`` names) and (team, opponent): rows and sum of yards per play."""
    rows = stats.filter(
        F.col("team").isNotNull() & F.col("opponent").isNotNull() & F.col("yards_per_play").isNotNull()
    )
    return rows.groupBy(*(by or ("season",)), "team", "opponent").agg(
        F.count(F.lit(1)).alias("n"), F.sum("yards_per_play").alias("y_sum")
    )


def _components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Connected-component label of every node of an undirected graph (label propagation)."""
    labels = np.arange(n_nodes)
    while True:
        new = labels.copy()
        np.minimum.at(new, src, labels[dst])
        np.minimum.at(new, dst, labels[src])
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def solve_season(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least-norm ratings of one season from its pair statistics; raises if the solver doesn't converge."""
    season = int(pdf["season"].iloc[0])
    mu = pdf["y_sum"].sum() / pdf["n"].sum()
    teams = pd.Index(sorted(set(pdf["team"]) | set(pdf["opponent"])))
    t = teams.get_indexer(pdf["team"])
    u = teams.get_indexer(pdf["opponent"])
    n = pdf["n"].to_numpy(dtype=float)
    r = pdf["y_sum"].to_numpy(dtype=float) - n * mu  # summed residuals per pair
    k = len(teams)
    # Unknowns: x[:k] = offense ratings, x[k:] = defense ratings; row model r = o[t] - d[u].
    games_off = np.bincount(t, weights=n, minlength=k)
    games_def = np.bincount(u, weights=n, minlength=k)
    diag = np.concatenate([games_off, games_def])
    b = np.concatenate([np.bincount(t, weights=r, minlength=k), -np.bincount(u, weights=r, minlength=k)])

    def normal(x: np.ndarray) -> np.ndarray:
        o, d = x[:k], x[k:]
        out = diag * x
        out[:k] -= np.bincount(t, weights=n * d[u], minlength=k)
        out[k:] -= np.bincount(u, weights=n * o[t], minlength=k)
        return out

    x = np.zeros(2 * k)
    res = b - normal(x)
    p = res.copy()
    rs = res @ res
    size = max(1.0, np.sqrt(b @ b))
    stop = (CG_TOLERANCE * size) ** 2
    for _ in range(CG_MAX_ITERATIONS):
        if rs <= stop:
            break
        ap = normal(p)
        alpha = rs / (p @ ap)
        x += alpha * p
        res -= alpha * ap
        rs_new = res @ res
        p = res + (rs_new / rs) * p
        rs = rs_new
    left = b - normal(x)
    if not np.sqrt(left @ left) <= CG_ACCEPTED * size:
        raise ArithmeticError(f"ratings of season {season} did not converge")
    # Null space: adding c to every o and d of one connected group changes no prediction.
    labels = _components(2 * k, t, u + k)
    for lab in np.unique(labels):
        members = labels == lab
        x[members] -= x[members].mean()
    return pd.DataFrame(
        {
            "season": season,
            "team": list(teams),
            "off_rating": x[:k],
            "def_rating": x[k:],
            "games_off": games_off.astype("int64"),
            "games_def": games_def.astype("int64"),
        }
    )


def opponent_adjusted_ypp(stats: DataFrame) -> DataFrame:
    """Per season and team (as offense or opponent): offensive and defensive ratings (higher
    defence means fewer yards allowed) and the games behind each."""
    pairs = pair_statistics(stats)
    return pairs.groupBy("season").applyInPandas(solve_season, RATINGS_SCHEMA)


def team_week_ratings_drift(stats: DataFrame) -> DataFrame:
    """Per season, week with games and team seen by then: its offensive rating over the schedule to date,
    the change since the season's previous week with games (null for a team new this week), and its
    games on offense to date.

    Weekly pair statistics are repeated for every later week of their season, and each week's schedule is
    solved as a group of its own.
    """
    weekly = pair_statistics(stats, "season", "week")
    weeks = weekly.groupBy("season").agg(F.collect_set("week").alias("weeks"))
    to_date = weekly.join(weeks, on="season").select(
        "season", F.explode(F.filter("weeks", lambda w: w >= F.col("week"))).alias("week"),
        "team", "opponent", "n", "y_sum",
    )

    def solve_week(pdf: pd.DataFrame) -> pd.DataFrame:
        return solve_season(pdf).assign(week=int(pdf["week"].iloc[0]))

    rated = to_date.groupBy("season", "week").applyInPandas(solve_week, f"{RATINGS_SCHEMA}, week int")
    before = F.lag("off_rating").over(Window.partitionBy("season", "team").orderBy("week"))
    return rated.select(
        "season", "week", "team", "off_rating", (F.col("off_rating") - before).alias("change"),
        F.col("games_off").alias("games_to_date"),
    )
