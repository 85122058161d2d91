"""Search in the play descriptions against brute-force scoring of every play."""

from __future__ import annotations

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from downfield.operators.plays import clean_plays
from downfield.operators.text_search import search_plays, write_text_index
from downfield.plans import queries
from downfield.sources.tables import read_table
from helpers import feed, play


def _words(text):
    """Runs of letters and digits, found character by character."""
    text = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text)
    return text.lower().split()


def _brute(rows, searches, most=10):
    texts = {(g, i): _words(text) for g, i, text in rows}
    mean, found = sum(map(len, texts.values())) / len(texts), []
    for search in searches:
        scores = {}
        for word in set(_words(search)):
            holders = [k for k, words in texts.items() if word in words]
            rarity = math.log(1 + (len(texts) - len(holders) + 0.5) / (len(holders) + 0.5))
            for k in holders:
                f = texts[k].count(word)
                scores[k] = scores.get(k, 0) + rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(texts[k]) / mean))
        best = sorted((-round(score, 6), k) for k, score in scores.items())[:most]
        found += [(search, rank, *k, pytest.approx(-score, abs=2e-6)) for rank, (score, k) in enumerate(best, 1)]
    return found


def _found(df):
    return sorted((r["search"], r["rank"], r["gameId"], r["id"], r["score"]) for r in df.collect())


def test_made_up_descriptions(spark, tmp_path):
    texts = [
        "Fumble, fumble! RECOVERED by B", "fumble  recovered", "Müller run for 5 yds", "MÜLLER's run", "x" * 3000, "", "...", None,
        "日本 run 5", "same words here", "same words here", "one_two three",
    ]
    rows = [play(1, i, "A", 1, 10, 1, playText=text) for i, text in enumerate(texts)]
    searches = ["fumble recovered fumble", "Fumble; recovered.", "müller RUN", "5", "same here", "two", "!?", "", "unknown"]
    write_text_index(clean_plays(feed(spark, rows)), str(tmp_path / "index"))
    got = search_plays(spark, str(tmp_path / "index"), searches, most=3)
    expected = _brute([(1, str(i), t) for i, t in enumerate(texts) if t is not None], searches, most=3)
    assert _found(got) == sorted(expected, key=lambda r: r[:2])
    assert {r["playText"] for r in got.filter("search = 'two'").collect()} == {"one_two three"}


def test_searches_over_the_feed(spark, sf001):
    plays = clean_plays(read_table(spark, sf001, "play_feed")).filter("playText IS NOT NULL")
    rows = [tuple(r) for r in plays.select("gameId", "id", "playText").collect()]
    got = queries.play_text_search(spark, sf001)
    searches = ["fumble recovered", "FG missed", "intercepted return 40", "ruling stands"]
    assert _found(got) == sorted(_brute(rows, searches), key=lambda r: r[:2])


def test_a_search_reads_the_folders_of_its_words(spark, sf0001, tmp_path):
    write_text_index(clean_plays(read_table(spark, sf0001, "play_feed")), str(tmp_path / "index"))
    found = search_plays(spark, str(tmp_path / "index"), ["fumble"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    entries = spark.read.parquet(str(tmp_path / "index/entries"))
    assert entries.filter("word = 'fumble'").select(F.count_distinct("bucket")).first()[0] == 1
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [(bucket" in plan
    assert "EqualTo(word,fumble)" in plan
