"""Cases at the edges of cleaning and decoding: odd times, ties, empty feeds, broken bodies, raw files."""

from __future__ import annotations

import json

from helpers import feed, feed_row, play
from pyspark.sql import functions as F

from downfield.functions.keys import parse_slice_path
from downfield.functions.payload import body_elements
from downfield.functions.rounding import exact_mean
from downfield.functions.timeparse import parse_wallclock
from downfield.operators.plays import clean_plays, success_flag
from downfield.operators.stats import team_game_stats
from downfield.plans import jobs
from downfield.sources.raw_files import scan_raw_plays
from downfield.sources.sinks import read_plays


def test_times_without_seconds_and_with_long_fractions(spark):
    texts = ["2024-08-31T20:10Z", "2024-08-31T20:10:00.1234567890Z", "2024-08-31T20:10Z\n", "2024-08-31 20:10-04:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [str(r[0]) for r in df.select(parse_wallclock("t")).collect()]
    assert got == ["2024-08-31 20:10:00", "2024-08-31 20:10:00.123456", "None", "2024-09-01 00:10:00"]


def test_slice_path_ends_with_its_suffix(spark):
    df = spark.createDataFrame([("raw/year=2024/week=1/A_plays.json",), ("raw/year=2024/week=1/A_plays.json\n",)], "p string")
    assert [r[0] for r in df.select(parse_slice_path("p")["week"]).collect()] == [1, None]


def test_only_whole_arrays_are_decoded(spark):
    # Bodies made up for the test, some broken on purpose.
    bodies = {
        '[{"id": "1"}]': 1,
        ' [\n1, 2 ]\n': 2,
        "[]": 0,
        "[1] [2]": None,
        "[1], [2]": None,
        "[1] junk ]": None,
        "[1]] ,[[2]": None,
        '{"id": 1}': None,
        "[1": None,
        "": None,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r["body"]: r["n"] for r in df.select("body", F.size(body_elements("body")).alias("n")).collect()}
    assert {b: (None if n in (None, -1) else n) for b, n in got.items()} == bodies


def test_copies_that_differ_in_their_week_only(spark):
    rows = [feed_row(gameId=1, id="1", week=1), feed_row(gameId=1, id="1", week=2)]
    picks = {clean_plays(feed(spark, r), with_text=text).first()["week"] for r in (rows, rows[::-1]) for text in (True, False)}
    assert len(picks) == 1


def test_mean_with_nan_and_small_negative_mean(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, 1.0), (2, -0.0001)], "k int, x double")
    got = {r["k"]: str(r["m"]) for r in df.groupBy("k").agg(exact_mean("x", 3).alias("m")).collect()}
    assert got == {1: "nan", 2: "0.0"}


def test_success_thresholds_are_a_parameter(spark):
    df = feed(spark, [play(1, 1, "A", 1, 10, 5)])
    assert df.select(success_flag(), success_flag((60, 70, 100, 100))).first()[:] == (True, False)


def test_an_empty_feed_converts_to_an_empty_table(spark, tmp_path):
    result = jobs.refresh_stats(spark, feed(spark, [feed_row()]), str(tmp_path))
    assert (result.plays_written, result.quarantined, result.team_game_rows) == (0, 1, 0)
    assert read_plays(spark, result.plays_path).count() == 0


def test_converting_a_season_again_quarantines_a_row_once(spark, tmp_path):
    raw = feed(spark, [feed_row(id="1"), feed_row(id="2", year=2023), play(1, 1, "A", 1, 10, 5)])
    plays, rejects = f"{tmp_path}/plays", f"{tmp_path}/quarantine"
    jobs.convert_raw_plays(raw, plays, rejects)
    jobs.reconvert_season(raw, 2024, plays, rejects)
    assert spark.read.parquet(rejects).count() == 2


def test_raw_files_convert_to_plays_and_stats(spark, tmp_path):
    folder = tmp_path / "raw" / "year=2024" / "week=1"
    folder.mkdir(parents=True)
    elements = [
        {"gameId": 1, "id": "1", "offense": "A", "defense": "B", "home": "A", "down": 1, "distance": 10, "yardsGained": 25},
        {"gameId": 1, "id": "2", "offense": "A", "defense": "B", "home": "A", "down": 2, "distance": 10, "yardsGained": 1},
    ]
    for key in "AB":  # the game lands under both of its teams
        (folder / f"{key}_plays.json").write_text(json.dumps(elements))
    row = team_game_stats(clean_plays(scan_raw_plays(spark, str(tmp_path / "raw")))).first()
    assert (row["team"], row["season"], row["week"]) == ("A", 2024, 1)
    assert row["yards_per_play"] == 13.0
