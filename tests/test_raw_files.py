"""Reading a raw store laid out one JSON-array file per slice, leniently and strictly.

The files are written by the test; their plays are made up and some are deliberately broken.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from downfield.sources.payloads import decode_payloads, split_corrupt_records
from downfield.sources.raw_files import read_raw_bodies, scan_raw_file_inferred, scan_raw_plays

FILES = {
    "year=2024/week=1/Texas_A&M_plays.json": '[{"gameId": 1, "id": "a", "down": 1}, {"gameId": 1, "id": "b", "extra": 5}]',
    "year=2024/week=1/Ole_Miss_plays.json": '[{"gameId": 2, "id": "a"}, {"gameId": 2, "id": "b", "down": "3rd"}, {"gameId": 2, "id": "c"}]',
    "year=2024/week=2/Ole_Miss_plays.json": '[{"gameId": 3, "id": "a"',
    "year=2024/week=3/Ole_Miss_plays.json": "[]",
    "year=2023/week=4/Ole_Miss_plays.json": '[\n  {"gameId": 5,\n   "id": "a"}\n]',
    "year=2023/week=5/Ole_Miss_plays.json": '[{"id": "a"}]',
    "year=2023/week=5/Ole_Miss_plays.json.tmp": '[{"gameId": 9, "id": "tmp"}]',
}


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> str:
    base = tmp_path_factory.mktemp("raw")
    for rel, text in FILES.items():
        path = base / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text + "\n", encoding="utf-8")
    return str(base)


def test_lenient_scan(spark, root):
    rows = scan_raw_plays(spark, root, season=2024).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault((r["week"], r["team_key"]), []).append(r)
    assert len(by_file[(1, "Texas_A&M")]) == 2
    ole = by_file[(1, "Ole_Miss")]
    assert len(ole) == 3 and sorted(r["down"] for r in ole if r["id"] == "b") == [None]
    assert all(r["gameId"] is None for r in by_file[(2, "Ole_Miss")])
    assert (3, "Ole_Miss") not in by_file
    assert all(r["year"] == 2024 for r in rows)


def test_lenient_scan_of_pretty_file_gives_null_rows(spark, root):
    rows = scan_raw_plays(spark, root, season=2023).filter("week = 4").collect()
    assert len(rows) >= 1 and all(r["gameId"] is None for r in rows)


def test_strict_split_of_files(spark, root):
    bodies = read_raw_bodies(spark, root)
    assert bodies.count() == 6
    split = split_corrupt_records(bodies).join(bodies.select("fetch_id", "week", "team"), "fetch_id")
    got = {(r["week"], r["pos"]): (r["status"], r["reason"]) for r in split.collect()}
    assert got[(2, None)] == ("rejected", "unparseable_body")
    assert got[(4, 0)] == ("good", None)
    assert got[(5, 0)] == ("rejected", "missing_key")
    assert not any(k[0] == 3 for k in got)
    decoded = decode_payloads(bodies).filter("week = 1 and team = 'Ole_Miss'").collect()
    assert sorted((r["id"], r["down"]) for r in decoded) == [("a", None), ("b", None), ("c", None)]


def test_inferred_single_file(spark, root):
    schema, df = scan_raw_file_inferred(spark, str(Path(root) / "year=2024/week=1/Texas_A&M_plays.json"))
    assert dict((f.name, f.dataType.simpleString()) for f in schema.fields)["gameId"] == "bigint"
    assert df.count() == 2 and "id" in df.columns


def test_season_filter_prunes_folders(spark, root):
    plan = scan_raw_plays(spark, root, season=2023)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    bodies = read_raw_bodies(spark, root, season=2023)
    assert bodies.count() == 2
