"""Infilling examples against a plain division into tokens, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from downfield.llm.fill_middle import SPAN, ArrayContainer, BitmapContainer, RunContainer, TokenEnds, container, rearrange, restored


def _expected(doc_id, text, seed=1, percent=90, suffix_first=20):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    before, middle, behind = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < suffix_first:
        return len(tokens), "spm", len(before), len(middle), f"<S>{behind}<P>{before}<M>{middle}"
    return len(tokens), "psm", len(before), len(middle), f"<P>{before}<S>{behind}<M>{middle}"


def _texts():
    draw = random.Random(3)
    odd = ["", " ", "a", "<", "<P", "x<S>y", "<M>", "<<P", "é\n\r\nß", "😀 a😀b", "a" * 200_000, "a b" * 70_000, "1" * 70_000, "{}[]^_`@"]
    return odd + ["".join(draw.choice("abZ <>PSM\né1") for _ in range(draw.randint(1, 90))) for _ in range(400)]


def test_documents_are_cut_at_the_same_places_as_by_a_list_of_tokens(make_docs, odd_rows):
    rows = [*enumerate(_texts(), 100), *(r[:2] for r in odd_rows)]
    got = rearrange(make_docs(rows)).withColumn("restored", restored()).collect()
    assert sorted(map(repr, ((r[0], *r[1:6]) for r in got))) == sorted(repr((i, *_expected(i, t))) for i, t in rows)
    texts = {(i, t or "") for i, t in rows}
    assert all((r["doc_id"], r["restored"]) in texts for r in got)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_shares_of_the_forms_are_parameters(make_docs):
    docs = make_docs((i, "one two three") for i in range(60))
    assert {r["form"] for r in rearrange(docs, percent=0).collect()} == {"plain"}
    assert {r["form"] for r in rearrange(docs, percent=100, suffix_first_percent=100).collect()} == {"spm"}


@pytest.mark.parametrize(
    ("places", "kind"),
    [
        (np.arange(0, SPAN, 40), ArrayContainer),
        (np.flatnonzero(np.random.default_rng(1).random(SPAN) < 0.4), BitmapContainer),
        (np.concatenate([np.arange(5, 30_000), np.arange(40_000, SPAN)]), RunContainer),
    ],
)
def test_every_container_selects_its_places(places, kind):
    made = container(places)
    assert isinstance(made, kind)
    assert [made.select(n) for n in range(0, len(places), 97)] == places[::97].tolist()


def test_ends_in_texts_of_several_spans():
    text = "ab, " * SPAN
    ends = TokenEnds(text)
    assert len(ends) == 3 * SPAN
    assert [ends.after(n) for n in (0, 1, 2, 3, 4, 3 * SPAN)] == [0, 2, 3, 4, 6, 4 * SPAN]


def test_empty_table_and_other_columns(make_docs):
    assert rearrange(make_docs([])).count() == 0
    docs = make_docs([(1, "some words")]).withColumns({"form": F.lit(1), "n": F.lit("x"), "output": F.lit(2)})
    assert rearrange(docs, percent=0).collect()[0]["output"] == "some words"
