"""Each query that has DuckDB SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from downfield.plans import queries
from downfield.plans.oracle import oracle_statements
from downfield.testing.compare import diff

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_duckdb_sql(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    problem = diff(df, STATEMENTS[name], sf001)
    assert problem is None, problem


@pytest.mark.parametrize("name", ["team_season_offense", "home_away_split", "ingest_outcomes"])
def test_smallest_tables_match_too(spark, sf0001, name):
    problem = diff(getattr(queries, name)(spark, sf0001), STATEMENTS[name], sf0001)
    assert problem is None, problem


@pytest.mark.parametrize("name", ["tag_scrimmage_plays", "drive_results", "calibrate_success_thresholds"])
def test_tables_with_tied_copies_match_too(spark, data_root, name):
    odd = str(data_root / "odd")
    problem = diff(getattr(queries, name)(spark, odd), STATEMENTS[name], odd)
    assert problem is None, problem
