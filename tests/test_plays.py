"""Cleaning the raw feed: quarantine, latest copy per play, wallclock parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from downfield.functions.timeparse import has_numeric_offset, parse_wallclock
from downfield.operators.plays import clean_plays, rejected_rows
from helpers import LANDED, feed, feed_row


def test_keyless_rows_are_quarantined(spark):
    rows = [feed_row(gameId=1, id="a"), feed_row(gameId=None, id="b"), feed_row(gameId=2, id=None)]
    df = feed(spark, rows)
    assert clean_plays(df).count() == 1
    assert rejected_rows(df).count() == 2


def test_latest_landed_copy_wins_then_greatest_slice(spark):
    later = LANDED + dt.timedelta(days=30)
    rows = [
        feed_row(gameId=1, id="a", ppa=0.1, team_key="A"),
        feed_row(gameId=1, id="a", ppa=0.2, team_key="B", landed_at=later),
        feed_row(gameId=1, id="b", ppa=0.3, team_key="A"),
        feed_row(gameId=1, id="b", ppa=0.4, team_key="B"),
        feed_row(gameId=1, id="c", ppa=0.5),
        feed_row(gameId=1, id="c", ppa=0.5),
    ]
    got = {r["id"]: r["ppa"] for r in clean_plays(feed(spark, rows)).collect()}
    assert got == {"a": 0.2, "b": 0.4, "c": 0.5}


def test_conversion_is_idempotent_and_order_free(spark):
    rows = [feed_row(gameId=g, id=str(i), ppa=float(i), team_key=k) for g in (1, 2) for i in range(5) for k in "AB"]
    a = clean_plays(feed(spark, rows))
    b = clean_plays(feed(spark, list(reversed(rows))).repartition(3))
    assert sorted(a.collect()) == sorted(b.collect())
    again = clean_plays(feed(spark, rows))
    assert sorted(again.collect()) == sorted(a.collect())
    assert a.count() == 10


def test_text_is_kept_byte_for_byte(spark):
    text = "  Ünïcode   run  "
    rows = [feed_row(gameId=1, id="a", playText=text, offense="Texas A&M")]
    got = clean_plays(feed(spark, rows)).collect()[0]
    assert got["playText"] == text and got["offense"] == "Texas A&M"


def test_wallclock_rules(spark):
    cases = {
        "2024-08-31T20:10:05.000Z": dt.datetime(2024, 8, 31, 20, 10, 5),
        "2024-08-31T20:10:05-04:00": dt.datetime(2024, 9, 1, 0, 10, 5),
        "2024-08-31T20:10:05": dt.datetime(2024, 8, 31, 20, 10, 5),
        "soon": None,
        "TBD": None,
        "": None,
        "00:00": None,
        "2024-08-31": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "w string")
    got = {
        r["w"]: (r["t"], r["o"])
        for r in df.select("w", parse_wallclock("w").alias("t"), has_numeric_offset("w").alias("o")).collect()
    }
    for text, expected in cases.items():
        assert got[text][0] == expected, text
    assert got["2024-08-31T20:10:05-04:00"][1] is True
    assert got["2024-08-31T20:10:05.000Z"][1] is False


def test_wallclock_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-08-31T20:10:05",)], "w string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        epoch = df.select(F.unix_timestamp(parse_wallclock("w")).alias("e")).collect()[0]["e"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2024, 8, 31, 20, 10, 5, tzinfo=dt.timezone.utc).timestamp())
