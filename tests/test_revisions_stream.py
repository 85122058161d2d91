"""Revisions of plays, counted by the stream, against a plain pass over all rows at once."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from downfield.schema import FEED_SCHEMA, SOURCE_COLUMNS
from downfield.sources.tables import read_table
from downfield.streaming.revisions_stream import (
    RevisionsPaths,
    collect_copies,
    count_revisions,
    read_revisions,
    run_revisions_stream_until_caught_up,
)
from helpers import feed, play

T0 = dt.datetime(2024, 9, 2)


def _day(n):
    return T0 + dt.timedelta(days=n)


def _stream(spark, folder, waves):
    """Land each wave as a file and run the stream after it, going on from its checkpoint."""
    paths = RevisionsPaths(f"{folder}/state")
    for wave in waves:
        wave.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        run_revisions_stream_until_caught_up(spark, f"{folder}/landing", paths)
    return {(r["gameId"], r["id"]): tuple(r)[2:] for r in read_revisions(spark, paths).collect()}


def test_revisions_of_a_hand_worked_game(spark, tmp_path):
    """Made-up copies: play 1 changes twice and back, play 2 only repeats, play 3 has a tie within a landing,
    and plays without keys are left out."""
    nan = float("nan")
    copies = [
        play(1, 1, "A", 1, 10, 5, ppa=0.5, landed_at=_day(0)),
        play(1, 1, "A", 1, 10, 7, ppa=None, landed_at=_day(2)),
        play(1, 1, "A", 1, 10, 5, ppa=0.5, landed_at=_day(4)),
        play(1, 2, "A", 2, 5, 0, ppa=nan, clock=(3, None), landed_at=_day(0)),
        play(1, 2, "A", 2, 5, 0, ppa=nan, clock=(3, None), landed_at=_day(2), team_key="B", week=2),
        play(1, 3, "A", 3, 5, 1, playText="a", clock=(None, None), landed_at=_day(0)),
        play(1, 3, "A", 3, 5, 1, playText="b", clock=None, landed_at=_day(1), team_key="A"),
        play(1, 3, "A", 3, 5, 1, playText="a", clock=(None, None), landed_at=_day(1), team_key="B"),
        play(None, 4, "A", 3, 5, 1, landed_at=_day(0)),
    ]
    expected = {
        (1, "1"): (3, 2, ["ppa", "yardsGained"], _day(4)),
        (1, "2"): (2, 0, [], None),
        (1, "3"): (2, 0, [], None),
    }
    orders = [copies, copies[::-1]]
    for n, rows in enumerate(orders):
        waves = [feed(spark, rows[:4]), feed(spark, rows[4:]), feed(spark, rows[:2])]  # the last one repeats rows
        assert _stream(spark, tmp_path / str(n), waves) == expected


def _key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_key, value))
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def test_revisions_of_the_feed_in_any_order(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "play_feed").select(*[f.name for f in FEED_SCHEMA.fields])
    best = defaultdict(dict)
    order = ["team_key", *[c for c in SOURCE_COLUMNS if c != "playText"], "year", "week", "playText"]
    for row in raw.filter("gameId IS NOT NULL AND id IS NOT NULL").collect():
        landings = best[row["gameId"], row["id"]]
        landings[row["landed_at"]] = max(landings.get(row["landed_at"], row), row, key=lambda r: [_key(r[c]) for c in order])
    expected = {}
    for key, landings in best.items():
        times, fields, revised = sorted(landings), set(), []
        for a, b in zip(times, times[1:]):
            changed = {c for c in SOURCE_COLUMNS if _key(landings[a][c]) != _key(landings[b][c])}
            fields |= changed
            revised += [b] if changed else []
        expected[key] = (len(times), len(revised), sorted(fields), revised[-1] if revised else None)
    assert any(revisions for _, revisions, _, _ in expected.values())
    slices = F.pmod(F.xxhash64("year", "week", "team_key"), F.lit(3))
    parts = [0, 1, 2]
    random.Random(1).shuffle(parts)
    assert _stream(spark, tmp_path, [raw.filter(slices == part) for part in parts]) == expected


def test_revisions_are_counted_without_python_workers(spark):
    """Made-up copies of one play; a call of Python for every play would take most of the time."""
    rows = feed(spark, [play(1, 1, "A", 1, 10, yards, landed_at=_day(yards)) for yards in (3, 4)])
    counted = count_revisions(collect_copies(rows))
    assert "Python" not in counted._jdf.queryExecution().toString()
    assert [tuple(r)[2:5] for r in counted.collect()] == [(2, 1, ["yardsGained"])]
