"""Importance resampling against a plain version that hashes every feature of every document."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from downfield.llm import importance_resampling
from downfield.llm.importance_resampling import draw_like_target, numbered, rank_by_target


def _features(text, longest):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _plain(rows, target, longest, buckets=10_000, least=20, percent=10):
    def totals(texts):
        return Counter(crc32(f.encode()) % buckets for t in texts for f in _features(t, longest)[1])

    s, t = totals(text for _, text in rows), totals(target)
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)
    ]
    result, long_enough = {}, []
    for i, text in rows:
        words, features = _features(text, longest)
        weight = sum(gain[crc32(f.encode()) % buckets] for f in features)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        result[i] = [i, len(features), weight, score, None]
        if len(words) >= least:
            long_enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(long_enough)[: percent * len(long_enough) // 100], 1):
        result[i][4] = rank
    return sorted(map(tuple, result.values()))


def _rows():
    draw = random.Random(8)
    vocabulary = [f"{c}{i}" for i in range(60) for c in ("Word", "é", "x-y", "日本", "3.")]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([0, 5, 19, 20, 60]))) for _ in range(300)]
    return [*enumerate(texts), (900, None), (901, ""), (902, "...\n"), (903, "word1 " * 30_000), (904, texts[4]), (905, texts[4])]


@pytest.mark.parametrize("longest", [1, 2])
@pytest.mark.parametrize("frequent", [20_000, 50])
def test_scores_and_ranks_are_those_of_plain_counting(spark, make_docs, monkeypatch, longest, frequent):
    monkeypatch.setattr(importance_resampling, "FREQUENT", frequent)
    monkeypatch.setattr(importance_resampling, "COUNTED", 100)  # so that tasks put rare features away midway
    rows, target = _rows(), ["word1 word2, word3", None, "", "é5 é6 é7 日本1 unseen"]
    got = rank_by_target(make_docs(rows), spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert sorted(map(tuple, got.collect())) == _plain(rows, target, longest)


def test_odd_rows_and_empty_tables(make_docs, odd_rows):
    docs = make_docs(odd_rows).withColumns({"weight": F.lit("x"), "rank": F.lit(0), "n": F.lit(1)})
    got = rank_by_target(docs, docs, percent=100).collect()
    assert len(got) == len(odd_rows)
    assert [r["rank"] for r in got if r["rank"]] == [1]  # the only text of 20 words or more
    nothing = make_docs([])
    assert rank_by_target(nothing, docs).count() == 0
    assert rank_by_target(docs, nothing).count() == len(odd_rows)
    with pytest.raises(ValueError):
        rank_by_target(docs, docs, longest=3)


def test_documents_like_the_target_are_drawn(make_docs):
    rows = [(i, " ".join(("yards touchdown" if i % 10 == 0 else "rain cloud").split() * 15)) for i in range(400)]
    drawn = draw_like_target(make_docs(rows), make_docs([(1, "touchdown for yards")]))
    assert drawn.columns == make_docs([]).columns
    ids = [r["doc_id"] for r in drawn.collect()]
    assert len(ids) == 40 and all(i % 10 == 0 for i in ids)


def test_numbering_over_many_partitions(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("key"))
    assert numbered(rows, [F.desc("key")]).filter("place != 5000 - key").count() == 0
