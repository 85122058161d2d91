"""The payload queries on the landed payload table against an independent decoder written with
Python's json module and explicit JSON type rules."""

from __future__ import annotations

import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from downfield.plans import queries
from downfield.schema import SOURCE_FIELDS

INT_FIELDS = {n for n, t in SOURCE_FIELDS if t.simpleString() == "int"}
LONG_FIELDS = {n for n, t in SOURCE_FIELDS if t.simpleString() == "bigint"}
TEXT_FIELDS = {n for n, t in SOURCE_FIELDS if t.simpleString() == "string"}


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _decode_value(name, v):
    """(decoded value, wrong type) of one field under the play schema."""
    if v is None:
        return None, False
    if name in INT_FIELDS:
        ok = _is_int(v) and -(2**31) <= v < 2**31
    elif name in LONG_FIELDS:
        ok = _is_int(v) and -(2**63) <= v < 2**63
    elif name == "ppa":
        ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        v = float(v) if ok else None
    elif name == "scoring":
        ok = isinstance(v, bool)
    elif name in TEXT_FIELDS:
        ok = isinstance(v, str)
    elif name == "clock":
        if not isinstance(v, dict):
            return None, True
        parts = {k: _decode_value("period", v.get(k)) for k in ("minutes", "seconds")}
        return {k: p[0] for k, p in parts.items()}, any(p[1] for p in parts.values())
    else:
        raise AssertionError(name)
    return (v if ok else None), not ok


def _elements(body: str):
    text = body.strip()
    if not (text.startswith("[") and text.endswith("]")):
        return None
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    return parsed if isinstance(parsed, list) else None


@pytest.fixture(scope="module")
def payload_rows(sf001):
    return pq.read_table(Path(sf001) / "play_payloads.parquet").to_pylist()


def _expected_decoded(payload_rows):
    out = {}
    for row in payload_rows:
        elements = _elements(row["body"])
        for pos, el in enumerate(elements or []):
            fields = el if isinstance(el, dict) else {}
            out[(row["fetch_id"], pos)] = {n: _decode_value(n, fields.get(n))[0] for n, _ in SOURCE_FIELDS}
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=0) or a == b
    return a == b


def test_decode_matches_python_decoder(spark, sf001, payload_rows):
    want = _expected_decoded(payload_rows)
    got = {}
    for r in queries.decode_payloads(spark, sf001).collect():
        d = r.asDict(recursive=True)
        got[(d["fetch_id"], d["pos"])] = {n: d[n] for n, _ in SOURCE_FIELDS}
    assert set(got) == set(want)
    for key, fields in want.items():
        for n, v in fields.items():
            assert _same(got[key][n], v), (key, n, got[key][n], v)


def test_split_matches_python_classifier(spark, sf001, payload_rows):
    want = {}
    for row in payload_rows:
        elements = _elements(row["body"])
        if elements is None:
            want[(row["fetch_id"], None)] = ("rejected", "unparseable_body")
            continue
        for pos, el in enumerate(elements):
            fields = el if isinstance(el, dict) else {}
            decoded = {n: _decode_value(n, fields.get(n)) for n, _ in SOURCE_FIELDS}
            if any(bad for _, bad in decoded.values()):
                want[(row["fetch_id"], pos)] = ("rejected", "type_mismatch")
            elif decoded["gameId"][0] is None or decoded["id"][0] is None:
                want[(row["fetch_id"], pos)] = ("rejected", "missing_key")
            else:
                want[(row["fetch_id"], pos)] = ("good", None)
    got = {(r["fetch_id"], r["pos"]): (r["status"], r["reason"]) for r in queries.split_corrupt_records(spark, sf001).collect()}
    assert got == want


def test_preview_matches(spark, sf001, payload_rows):
    want = {}
    for row in payload_rows:
        elements = _elements(row["body"])
        for pos, el in enumerate((elements or [])[:3]):
            fields = el if isinstance(el, dict) else {}
            want[(row["fetch_id"], pos)] = (len(elements), _decode_value("id", fields.get("id"))[0],
                                            _decode_value("down", fields.get("down"))[0])
    got = {(r["fetch_id"], r["pos"]): (r["total_plays"], r["id"], r["down"]) for r in queries.preview_raw_slices(spark, sf001).collect()}
    assert got == want


def test_landing_matches(spark, sf001, payload_rows):
    stored = {r["path"] for r in pq.read_table(Path(sf001) / "raw_objects.parquet").to_pylist()}
    latest = {}
    for row in payload_rows:
        key = (row["year"], row["week"], row["team"].replace(" ", "_"))
        rank = (row["fetched_at"], row["fetch_id"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, row["body"])
    want = set()
    for (year, week, key), (_, body) in latest.items():
        path = f"raw/year={year}/week={week}/{key}_plays.json"
        elements = _elements(body)
        if path in stored or not elements:
            continue
        want.add((year, week, key, path, len(elements)))
    got = {tuple(r) for r in queries.ingest_payload_slices(spark, sf001).collect()}
    assert got == want
