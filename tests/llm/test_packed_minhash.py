"""Near copies by packed signatures against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from downfield.llm import packed_minhash
from downfield.llm.packed_minhash import VALUES, band_keys, find_near_copies, least_agreeing, minima, packed


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)


def _brute(rows, percent=80):
    sets = [(i, _shingles(text)) for i, text in rows]
    top = {i: i for i, _ in rows}
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and top[i] != top[j]:
                low, high = sorted((top[i], top[j]))
                top = {k: low if t == high else t for k, t in top.items()}
    return sorted((i, len(s), top[i], top[i] == i) for i, s in sets)


def _families():
    """Made-up texts: families whose members have some words changed, so that their similarities lie around the
    threshold, and texts that only share a passage."""
    draw, rows = random.Random(6), []
    passage = " ".join(f"p{i}" for i in range(60))
    for members in (1, 2, 3, 10, 150):
        base = [f"w{draw.randint(0, 9000)}" for _ in range(120)]
        for _ in range(members):
            words = list(base)
            for at in draw.sample(range(120), draw.randint(0, 9)):
                words[at] = f"W{draw.randint(0, 9000)}"
            rows.append(" ".join(words))
    rows += [" ".join([passage, *(f"q{draw.randint(0, 9000)}" for _ in range(50))]) for _ in range(40)]
    rows += [rows[0].upper(), rows[5].replace(" ", "\n\t"), "a b", "A  b", "b a", "a", "a a", "a a a", "é", "É", *["same text"] * 30]
    draw.shuffle(rows)
    return [*enumerate(rows, 10)]


@pytest.mark.parametrize("block", [512, 16])
def test_groups_are_those_of_brute_force(make_docs, monkeypatch, block):
    monkeypatch.setattr(packed_minhash, "BLOCK", block)
    rows = _families()
    assert sorted(map(tuple, find_near_copies(make_docs(rows)).collect())) == _brute(rows)


def test_groups_are_found_without_leaders(make_docs, monkeypatch):
    """Comparing the groups of a band must find every link that the leaders missed."""
    monkeypatch.setattr(packed_minhash, "CHECKED", 1)
    rows = _families()
    assert sorted(map(tuple, find_near_copies(make_docs(rows), percent=85).collect())) == _brute(rows, 85)


def test_odd_rows_and_empty_table(make_docs, odd_rows):
    docs = make_docs(odd_rows).withColumns({"node": F.lit("x"), "kept": F.lit(0), "bands": F.lit(1)})
    got = sorted(map(tuple, find_near_copies(docs).collect()), key=repr)
    assert got == sorted(
        [(1, 0, 1, True), (2, 0, 2, True), (None, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True), (4, 0, 4, True), (5, 7, 5, True), (6, 1, 6, True)],
        key=repr,
    )
    assert find_near_copies(make_docs([])).count() == 0
    assert [tuple(r) for r in find_near_copies(make_docs([(None, "a b c")])).collect()] == [(None, 2, None, True)]


def test_signatures_estimate_similarity_and_bands_find_similar_texts():
    draw = np.random.default_rng(2)
    lost, agreed = 0, []
    for _ in range(400):
        values = draw.integers(1 << 63, size=200, dtype=np.uint64)
        one, other = values[:180], values[20:]  # 160 of 200 shared
        marks = minima([one, other])
        bits = np.bitwise_xor(*packed(marks))
        agreed.append(VALUES - np.bitwise_count((bits | (bits >> np.uint64(1))) & np.uint64(packed_minhash.LOW_BITS)).sum())
        lost += not (np.equal(*band_keys(marks))).any()
    assert abs((np.mean(agreed) / VALUES - 1 / 4) / (3 / 4) - 0.8) < 0.01
    assert min(agreed) >= least_agreeing(80)
    assert lost == 0
