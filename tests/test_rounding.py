"""Exact rounding helpers against Python's Fraction arithmetic."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from downfield.functions.rounding import exact_mean, mean_of_rounded, round_ratio


def _half_away(q: Fraction, scale: int) -> float:
    unit = Fraction(1, 10**scale)
    steps = abs(q) / unit
    whole = int(steps)
    if steps - whole >= Fraction(1, 2):
        whole += 1
    value = Fraction(whole) * unit
    return float(-value if q < 0 else value)


def test_round_ratio_is_exact(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-5000, 5000), rng.randint(1, 400)) for _ in range(3000)]
    pairs += [(323, 80), (1, 8), (-1, 8), (5, 2), (-5, 2), (1, 2000), (0, 7), (7, 0), (None, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_ratio("n", "d", 3).alias("r")).collect()
    for row in got:
        n, d = row["n"], row["d"]
        want = None if n is None or d == 0 else _half_away(Fraction(n, d), 3)
        assert row["r"] == want, (n, d, row["r"], want)


def test_mean_of_rounded_values_is_exact(spark):
    rng = random.Random(5)
    groups = []
    for g in range(300):
        size = rng.randint(1, 9)
        groups += [(g, round(rng.uniform(-3, 12), 3)) for _ in range(size)]
        if g % 7 == 0:
            groups.append((g, None))
    df = spark.createDataFrame(groups, "g int, v double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(mean_of_rounded("v", 3, 2).alias("m")).collect()}
    for g in {k for k, _ in groups}:
        values = [Fraction(Decimal(str(v))) for k, v in groups if k == g and v is not None]
        want = _half_away(sum(values) / len(values), 2) if values else None
        assert got[g] == want, (g, got[g], want)


def test_exact_mean_of_six_decimal_values(spark):
    rng = random.Random(3)
    rows = [(g, round(rng.uniform(-4, 4), 6)) for g in range(200) for _ in range(rng.randint(1, 5))]
    rows += [(1000, 0.00005), (1000, 0.0)]  # mean 0.000025 rounds to 0.0
    rows += [(1001, 0.00015), (1001, 0.0)]  # mean 0.000075 rounds up to 0.0001
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean("v", 4).alias("m")).collect()}
    for g in {k for k, _ in rows}:
        values = [Fraction(Decimal(str(v))) for k, v in rows if k == g]
        assert got[g] == _half_away(sum(values) / len(values), 4), g
    assert got[1000] == 0.0 and got[1001] == 0.0001


def test_non_finite_values_make_the_mean_nan(spark):
    # Made-up values: NaN and infinity have no decimal form, but they aren't null either.
    df = spark.createDataFrame([(1, 0.5), (1, float("nan")), (1, float("inf")), (1, 1.5)], "g int, v double")
    row = df.groupBy("g").agg(exact_mean("v", 4).alias("m"), mean_of_rounded("v", 3, 2).alias("r")).first()
    assert row["m"] != row["m"] and row["r"] == 1.0
