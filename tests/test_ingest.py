"""Ingest bookkeeping laws over the landed tables, and landing captured bodies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from downfield.operators import ingest
from downfield.plans import queries
from downfield.sources.payloads import land_payload_slices, list_raw_store, read_raw_store
from downfield.sources.tables import read_table


def test_grid_size_and_keys(spark, sf001):
    teams = read_table(spark, sf001, "teams")
    grid = ingest.request_grid(teams)
    listed = teams.filter("is_listed").count()
    assert grid.count() == 75 * listed
    bad = grid.filter(F.col("team_key") != F.replace(F.col("team"), F.lit(" "), F.lit("_"))).count()
    assert bad == 0
    row = grid.filter("year = 2024 and week = 3").first()
    assert row["path"] == f"raw/year=2024/week=3/{row['team_key']}_plays.json"


def test_pending_plus_stored_is_grid(spark, sf001):
    grid = queries.request_grid(spark, sf001)
    pending = queries.pending_requests(spark, sf001)
    stored = grid.join(read_table(spark, sf001, "raw_objects").select("path"), "path", "left_semi")
    assert pending.count() + stored.count() == grid.count()


def test_adding_a_stored_file_removes_its_slice(spark, sf001):
    grid = queries.request_grid(spark, sf001)
    objects = read_table(spark, sf001, "raw_objects")
    pending = ingest.pending_requests(grid, ingest.stored_paths(objects))
    first = pending.orderBy("year", "week", "team").first()
    extra = spark.createDataFrame([(first["path"], 10, dt.datetime(2025, 1, 1))], "path string, bytes long, modified_at timestamp")
    after = ingest.pending_requests(grid, ingest.stored_paths(objects.unionByName(extra)))
    assert after.count() == pending.count() - 1
    assert after.filter(F.col("path") == first["path"]).count() == 0


def test_outcomes_sum_to_grid(spark, sf001):
    out = {r["outcome"]: r["slices"] for r in queries.ingest_outcomes(spark, sf001).collect()}
    assert set(out) == set(ingest.OUTCOMES)
    assert sum(out.values()) == queries.request_grid(spark, sf001).count()


def test_outcome_rules(spark):
    grid = spark.createDataFrame(
        [(2024, w, "T", "T", f"raw/year=2024/week={w}/T_plays.json") for w in range(1, 9)],
        "year int, week int, team string, team_key string, path string",
    )
    stored = spark.createDataFrame([("raw/year=2024/week=1/T_plays.json",)], "path string")
    t0 = dt.datetime(2024, 1, 1)
    attempts = [
        (1, 2024, 1, "T", 1, 200, 5, t0),
        (2, 2024, 3, "T", 1, None, None, t0),
        (3, 2024, 4, "T", 1, 503, None, t0),
        (4, 2024, 4, "T", 2, 200, 0, t0 + dt.timedelta(minutes=1)),
        (5, 2024, 5, "T", 1, 401, None, t0),
        (6, 2024, 6, "T", 1, 200, 12, t0),
        (7, 2024, 7, "T", 1, 429, None, t0),
        (8, 2024, 8, "T", 1, 200, 4, t0),
        (8, 2024, 8, "T", 1, 200, 4, t0),
    ]
    log = spark.createDataFrame(
        attempts, "attempt_id long, year int, week int, team string, attempt int, http_status int, n_plays int, attempted_at timestamp"
    )
    got = {r["week"]: r["outcome"] for r in ingest.slice_outcomes(grid, stored, log).collect()}
    assert got == {1: "skipped", 2: "not_attempted", 3: "failed", 4: "empty", 5: "empty", 6: "success", 7: "failed", 8: "success"}
    counts = {r["outcome"]: r["slices"] for r in ingest.ingest_outcomes(grid, stored, log).collect()}
    assert counts == {"skipped": 1, "not_attempted": 1, "failed": 2, "empty": 2, "success": 2}


def test_landed_slices_ignore_leftovers(spark):
    objects = spark.createDataFrame(
        [
            ("raw/year=2024/week=3/Texas_A&M_plays.json", 10),
            ("raw/year=2024/week=3/Texas_A&M_plays.json.tmp", 11),
            ("raw/year=2024/week=3/Texas_A&M_plays.json.bak", 12),
            ("raw/year=2024/week=x/T_plays.json", 13),
            ("other/year=2024/week=3/T_plays.json", 14),
        ],
        "path string, bytes long",
    )
    got = [tuple(r) for r in ingest.landed_slices(objects).collect()]
    assert got == [(2024, 3, "Texas_A&M", 10)]


def test_landing_is_resumable(spark, tmp_path):
    # Bodies are made up for the test.
    t = dt.datetime(2024, 9, 1)
    rows = [
        (1, 2024, 1, "Team One", t, '[{"gameId": 1, "id": "a"}, {"gameId": 1, "id": "b", "down": "x"}]'),
        (2, 2024, 1, "Team One", t - dt.timedelta(days=1), '[{"gameId": 1, "id": "old"}]'),
        (3, 2024, 2, "Team & Two", t, "[]"),
        (4, 2024, 3, "Team & Two", t, '[{"gameId": 3'),
        (5, 2024, 4, "Team & Two", t, '[{"gameId": 4, "id": "a"}]'),
    ]
    payloads = spark.createDataFrame(rows, "fetch_id long, year int, week int, team string, fetched_at timestamp, body string")
    listed = spark.createDataFrame([("raw/year=2024/week=4/Team_&_Two_plays.json",)], "path string")
    root = str(tmp_path / "raw")
    first = land_payload_slices(spark, payloads, listed, root, str(tmp_path / "staged1")).collect()
    assert [(r["year"], r["week"], r["team_key"], r["n_plays"]) for r in first] == [(2024, 1, "Team_One", 2)]
    on_disk = list_raw_store(spark, root).collect()
    assert [(r["year"], r["week"], r["team_key"]) for r in on_disk] == [(2024, 1, "Team_One")]
    stored = listed.unionByName(list_raw_store(spark, root).select("path"))
    second = land_payload_slices(spark, payloads, stored, root, str(tmp_path / "staged2")).collect()
    assert second == []
    raw = read_raw_store(spark, root).collect()
    assert sorted(r["id"] for r in raw) == ["a", "b"]
    assert {r["team_key"] for r in raw} == {"Team_One"}


def test_landing_laws_on_landed_tables(spark, sf001, tmp_path):
    root = str(tmp_path / "raw")
    first = queries.ingest_payload_slices(spark, sf001, raw_root=root).collect()
    assert first, "some captured slices are not stored yet"
    again = queries.ingest_payload_slices(spark, sf001, raw_root=root).collect()
    assert again == []
    landed = {(r["year"], r["week"], r["team_key"]) for r in list_raw_store(spark, root).collect()}
    assert landed == {(r["year"], r["week"], r["team_key"]) for r in first}


def test_landing_does_not_depend_on_row_order(spark, sf001, tmp_path):
    payloads = read_table(spark, sf001, "play_payloads")
    stored = ingest.stored_paths(read_table(spark, sf001, "raw_objects"))
    a = land_payload_slices(spark, payloads, stored, str(tmp_path / "a"), str(tmp_path / "sa")).collect()
    shuffled = payloads.orderBy(F.rand(3)).repartition(5)
    b = land_payload_slices(spark, shuffled, stored, str(tmp_path / "b"), str(tmp_path / "sb")).collect()
    assert sorted(a) == sorted(b)
