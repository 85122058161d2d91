"""Slice files stored as received, their schemas, and loading new ones into existing tables. All bodies are
made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from helpers import feed, play

from downfield.operators.plays import clean_plays
from downfield.operators.stats import team_game_stats
from downfield.plans import incremental, jobs
from downfield.sources.payloads import infer_slice_schemas, read_slice_files, slice_file_plays, store_slice_files
from downfield.sources.sinks import read_game_stats, read_plays

FETCHED = dt.datetime(2024, 9, 9)
ELEMENTS = [
    {"gameId": 1, "id": "1", "offense": "A", "defense": "B", "home": "A", "down": 1, "distance": 10, "yardsGained": 30},
    {"gameId": 9, "id": "1", "offense": "A", "defense": "B", "home": "A", "down": 2, "distance": 10, "yardsGained": 1, "new": 1},
    {"id": "keyless"},
]


def _payloads(spark, bodies):
    rows = [(i, 2024, 1, team, FETCHED, body) for i, (team, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id long, year int, week int, team string, fetched_at timestamp, body string")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compact_and_pretty_files_give_the_same_plays(spark, tmp_path):
    nothing = spark.createDataFrame([], "path string")
    tables = []
    for name, indent in (("compact", None), ("pretty", 2)):
        raw = str(tmp_path / name)
        store_slice_files(_payloads(spark, [("A & B", json.dumps(ELEMENTS, indent=indent)), ("C", "[]")]), nothing, raw)
        files = read_slice_files(spark, raw)
        assert [(r["team_key"], r["landed_at"]) for r in files.collect()] == [("A_&_B", FETCHED)]
        tables.append(clean_plays(slice_file_plays(files)))
    assert tables[0].count() == 2 and _same(*tables)


def test_schema_of_a_body(spark):
    body = '[{"id": "1", "id": 2, "ppa": 1.0, "down": 1.0, "New": [1]}, {"ppa": 3, "down": null, "New": {}}, 7]'
    schemas = infer_slice_schemas(_payloads(spark, [("A", body), ("B", "[1"), ("C", "[]")]))
    got = {r["field"]: (r["elements"], r["present"], r["nulls"], r["json_types"], r["status"]) for r in schemas.collect()}
    assert len(got) == 28  # the source fields and one more
    assert got["id"] == (3, 1, 0, ["integer"], "mistyped")
    assert got["ppa"] == (3, 2, 0, ["integer", "number"], "ok")
    assert got["down"] == (3, 2, 1, ["number"], "mistyped")
    assert got["New"] == (3, 2, 0, ["array", "object"], "unknown")
    assert got["home"] == (3, 0, 0, [], "missing")


@pytest.mark.parametrize("stopped", [None, "write_quarantine", "write_plays", "write_game_stats"])
def test_loading_new_slices_equals_a_full_build(spark, tmp_path, monkeypatch, stopped):
    old = feed(spark, [play(1, i, "A", 1, 10, i, landed_at=FETCHED - dt.timedelta(days=1)) for i in range(3)])
    payloads = _payloads(spark, [("A", json.dumps(ELEMENTS)), ("Stored", json.dumps(ELEMENTS))])
    stored = spark.createDataFrame([("raw/year=2024/week=1/Stored_plays.json",)], "path string")
    raw, tables = str(tmp_path / "raw"), str(tmp_path / "tables")
    jobs.refresh_stats(spark, old, tables)
    if stopped:
        write = getattr(jobs, stopped)

        def stop(rows, path, *args, **options):
            write(rows.limit(1), path, *args, **options)  # what a stop half-way may leave
            raise RuntimeError("stopped while writing")

        with monkeypatch.context() as patch:
            patch.setattr(jobs, stopped, stop)
            with pytest.raises(jobs.StageError, match="aggregate" if stopped == "write_game_stats" else "convert"):
                incremental.load_new_slices(spark, old, payloads, stored, raw, tables)
    whole = None
    for landed in (0 if stopped else 1, 0):
        result = incremental.load_new_slices(spark, old, payloads, stored, raw, tables)
        assert (result.slices_landed, result.tables.quarantined) == (landed, 1)
        whole = whole or clean_plays(old.unionByName(slice_file_plays(read_slice_files(spark, raw))))
        assert whole.count() == 4
        assert _same(read_plays(spark, result.tables.plays_path), whole)
        assert _same(read_game_stats(spark, result.tables.stats_path), team_game_stats(whole))


def test_a_failed_landing_changes_no_table(spark, tmp_path, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped while landing")

    monkeypatch.setattr(incremental, "store_slice_files", stop)
    with pytest.raises(jobs.StageError, match="land"):
        nothing = spark.createDataFrame([], "path string")
        incremental.load_new_slices(spark, feed(spark, []), _payloads(spark, []), nothing, str(tmp_path / "raw"), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()
