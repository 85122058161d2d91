"""Exact de-duplication, source mixing and sharding against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from downfield.llm.exact_dedup import DigestIndex, drop_copies
from downfield.llm.mixing import count_copies, mix, plan_mix, word_count
from downfield.llm.sharding import assign_shards


def test_index_keeps_the_longest_copy(spark, make_docs, tmp_path):
    rows = [(1, "a b"), (2, "a  b"), (3, "ab"), (4, "c"), (5, None), (6, " "), (7, "")]
    index = DigestIndex(spark, f"{tmp_path}/index", buckets=4)
    got = {r["doc_id"]: r for r in index.add(make_docs(rows)).collect()}
    assert {i: r["keep_id"] for i, r in got.items()} == {1: 2, 2: 2, 3: 2, 4: 4, 5: 6, 6: 6, 7: 6}
    assert {i for i, r in got.items() if r["kept"]} == {2, 4, 6}
    assert got[1]["group_size"] == 3
    assert bytes(got[4]["digest"]) == hashlib.sha256(b"c").digest()


def test_later_batches_meet_the_index(spark, make_docs, tmp_path):
    index = DigestIndex(spark, f"{tmp_path}/index", buckets=4)
    index.add(make_docs([(1, "a"), (2, "b")])).collect()
    again = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in index.add(make_docs([(3, "a "), (4, "c"), (2, "b")])).collect()}
    assert again == {3: (1, False), 4: (4, True), 2: (2, False)}
    assert index.rows().count() == 3
    reopened = DigestIndex(spark, f"{tmp_path}/index", buckets=4)
    assert reopened.rows().count() == 3


def test_dropping_copies_of_odd_rows(spark, make_docs, odd_rows, tmp_path):
    docs = make_docs(odd_rows)
    kept = drop_copies(docs, DigestIndex(spark, f"{tmp_path}/index"))
    assert kept.columns == docs.columns
    texts = [re.sub(r"\s", "", r["text"] or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == 4
    nothing = drop_copies(docs.limit(0), DigestIndex(spark, f"{tmp_path}/empty"))
    assert nothing.count() == 0


def _sources(seed=1):
    draw = random.Random(seed)
    sizes = {"a": 300, "b": 200, "c": 20, None: 100}
    return [(n, "w " * draw.randint(1, 60), s) for n, s in enumerate(s for s, k in sizes.items() for _ in range(k))]


def test_mix_reaches_its_targets(make_docs):
    docs = make_docs(_sources())
    plan = plan_mix(docs)
    got = count_copies(docs.select("doc_id", "source", word_count().alias("size")), plan).collect()
    size, target, taken = defaultdict(int), {}, defaultdict(int)
    for r in got:
        assert 0 <= r["taken"] <= 2
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        taken[r["source"]] += r["taken"] * r["size"]
    # Weights by turns 3, 1, 2, 3; a source is full at twice its size and leaves the rest to the others.
    weights, left, full = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(size.values()), {}
    while new := {s: 2 * size[s] for s in weights if s not in full and left * weights[s] / sum(w for x, w in weights.items() if x not in full) > 2 * size[s]}:
        full |= new
        left -= sum(new.values())
    rest = sum(w for s, w in weights.items() if s not in full)
    for s, weight in weights.items():
        assert abs(target[s] - full.get(s, left * weight / max(rest, 1))) < 1e-6 * target[s]
        assert abs(taken[s] - target[s]) <= 60
    again = count_copies(docs.repartition(5).select("doc_id", "source", word_count().alias("size")), plan_mix(docs.repartition(3)))
    assert sorted((r["doc_id"], r["taken"]) for r in again.collect()) == sorted((r["doc_id"], r["taken"]) for r in got)


def test_mix_of_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert all((r["text"] or "").split() for r in mixed.collect())
    assert mix(docs.limit(0)).count() == 0


def test_sources_of_empty_texts_are_left_out(make_docs):
    rows = [(1, None, "a"), (2, " ", "a"), *((n, "w " * 10, "b") for n in range(10, 30)), (3, "", None)]
    docs = make_docs(rows)
    assert {r["source"] for r in mix(docs).collect()} == {"b"}
    targets = {r["source_key"]: (r["source_size"], r["target"]) for r in plan_mix(docs).collect()}
    assert targets == {"=a": (0, 0.0), "=b": (200, 300.0), "": (0, 0.0)}
    assert mix(make_docs(rows[:2])).count() == 0


def test_shards_are_even_and_keep_copies_together(make_docs):
    draw = random.Random(2)
    rows = [(n, "y" * draw.randint(1, 400)) for n in range(3000)] + [(5000 + n, "copy") for n in range(20)]
    got = assign_shards(make_docs(rows), shards=8).collect()
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r["shard"]].append(r)
    sums = [sum(r["size"] for r in shard) for shard in by_shard.values()]
    assert sorted(by_shard) == list(range(8)) and len(got) == len(rows)
    assert max(sums) - min(sums) < 0.1 * sum(sums) / 8
    assert all(sorted(r["slot"] for r in shard) == list(range(len(shard))) for shard in by_shard.values())
    assert len({r["shard"] for r in got if r["doc_id"] >= 5000}) == 1


def test_shards_of_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    assert assign_shards(docs).count() == len(odd_rows)
    assert assign_shards(docs.limit(0)).count() == 0
