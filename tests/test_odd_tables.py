"""Laws that must hold on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from downfield.plans import queries


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return str(data_root / "odd")


def test_stats_laws(spark, odd):
    stats = queries.build_team_game_stats(spark, odd)
    bad = stats.filter(
        (F.col("third_down_conv") > F.col("third_down_attempts"))
        | (F.col("third_down_attempts") > F.col("plays"))
        | ~F.coalesce(F.col("success_rate").between(0, 1), F.lit(True))
        | ~F.coalesce(F.col("big_play_pct").between(0, 1), F.lit(True))
        | ~F.coalesce(F.col("third_down_pct").between(0, 1), F.lit(True))
    )
    assert bad.count() == 0
    total = stats.agg(F.sum("plays")).first()[0]
    assert total == queries.tag_scrimmage_plays(spark, odd).count()


def test_ingest_laws(spark, odd):
    grid = queries.request_grid(spark, odd).count()
    assert sum(r["slices"] for r in queries.ingest_outcomes(spark, odd).collect()) == grid
    assert queries.reconcile_fetch_with_landed(spark, odd).count() == grid


def test_conversion_is_key_unique(spark, odd):
    plays = queries.convert_raw_plays(spark, odd)
    assert plays.count() == plays.select("gameId", "id").distinct().count()
    assert plays.filter(F.col("gameId").isNull() | F.col("id").isNull()).count() == 0
