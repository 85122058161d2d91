"""Held-out accuracy of the classifiers, and laws of the language model. All texts are made up."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from downfield.llm import language_model
from downfield.llm.labelled import labelled_sample
from downfield.llm.quality_classifier import classify_quality
from downfield.llm.toxicity import classify_toxicity, drop_toxic

SYLLABLES = "ka lo mi ter san vo ri pel un da shi gor".split()


def _sentence(draw, words=40):
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words))


def _measure(rows, truth):
    held = [r for r in rows if r["held_out"] and r["doc_id"] in truth]
    return np.mean([r["predicted"] == truth[r["doc_id"]] for r in held])


def test_toxic_documents_are_found(spark, make_docs, odd_rows):
    draw, rows, truth = random.Random(1), [], {}
    for n in range(400):
        words, truth[n] = _sentence(draw).split(), int(n % 3 == 0)
        if truth[n]:
            for _ in range(3):  # insults, one in four with a character put in
                insult = draw.choice(["blockhead", "nitwit", "dunce"])
                at = draw.randint(1, len(insult) - 1)
                words.insert(draw.randint(0, len(words)), insult if draw.random() < 0.75 else f"{insult[:at]}x{insult[at:]}")
        rows.append((n, " ".join(words)))
    labels = spark.createDataFrame([*truth.items(), (None, 1), (9000, None)], "doc_id bigint, toxic int")
    docs = make_docs([*rows, *((5000 + n, r[1]) for n, r in enumerate(odd_rows)), (6000, "you n.i.t.w.i.t and d u n c e")])
    got = classify_toxicity(docs, labels).collect()
    assert len(got) == 400 + len(odd_rows) + 1 and all(0 <= r["score"] <= 1 for r in got)
    assert _measure(got, truth) > 0.97
    assert {r["doc_id"]: r["predicted"] for r in got}[6000] == 1
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.filter("doc_id is not null").count() == sum(r["predicted"] == 0 for r in got)


def test_threats_of_ordinary_words_are_found(spark, make_docs):
    """Every word of the made-up threats is as common in clean documents; only their order tells."""
    draw, rows, truth = random.Random(4), [], {}
    for n in range(400):
        words, truth[n] = _sentence(draw).split(), int(n % 3 == 0)
        for _ in range(3):
            threat = "we will find you and hurt you".split()
            if truth[n]:
                at = draw.randint(0, len(words))
                words = [*words[:at], " ".join(threat), *words[at:]]
            else:
                for word in threat:
                    words.insert(draw.randint(0, len(words)), word)
        rows.append((n, " ".join(words)))
    labels = spark.createDataFrame([*truth.items()], "doc_id bigint, toxic int")
    assert _measure(classify_toxicity(make_docs(rows), labels).collect(), truth) > 0.95


def test_insults_in_rare_letters_are_found(spark, make_docs):
    """Made-up texts in Latin letters and digits, each with a few made-up Cyrillic words of equal length."""
    draw, rows, truth = random.Random(5), [], {}
    for n in range(400):
        words, truth[n] = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789äöüß", k=5)) for _ in range(60)], int(n % 3 == 0)
        for _ in range(3):
            words.insert(draw.randint(0, len(words)), draw.choice(["дубина", "болван"] if truth[n] else ["погода", "музыка", "яблоко"]))
        rows.append((n, " ".join(words)))
    labels = spark.createDataFrame([*truth.items()], "doc_id bigint, toxic int")
    assert _measure(classify_toxicity(make_docs(rows), labels).collect(), truth) > 0.95


def test_long_labelled_texts_are_learnt_from(spark, make_docs):
    """Made-up documents of which all toxic ones, or all bad ones, are long."""
    draw, rows, truth = random.Random(7), [], {}
    for n in range(150):
        truth[n] = n % 2
        words = _sentence(draw, 4000 if truth[n] else 40).split()
        for _ in range(30 * truth[n]):
            words.insert(draw.randint(0, len(words)), draw.choice(["blockhead", "nitwit", "dunce"]))
        rows.append((n, " ".join(words)))
    labels = spark.createDataFrame([(n, t, 1 - t) for n, t in truth.items()], "doc_id bigint, toxic int, quality int")
    docs = make_docs(rows)
    assert min(len(text) for n, text in rows if truth[n]) > 20_000
    assert _measure(classify_toxicity(docs, labels).collect(), truth) > 0.95
    junk = make_docs([(n, text.replace(" ", "$$$ ") if truth[n] else text) for n, text in rows])
    assert _measure(classify_quality(junk, labels).collect(), {n: 1 - t for n, t in truth.items()}) > 0.95


def test_samples_stay_within_their_size(spark, make_docs):
    docs = make_docs([(n, "x" * (900 if n % 4 == 0 else 8)) for n in range(200)] + [(500, None)])
    labels = spark.createDataFrame([(n, int(n < 100)) for n in range(200)] + [(500, 1), (501, None)], "doc_id bigint, toxic int")
    sample = labelled_sample(docs, labels, "toxic", 1000, most_chars=3000)
    for _, texts in sample.groupby("label")["text"]:
        assert 1000 < texts.str.len().sum() <= 3000 and {8, 900} == set(texts.str.len())
    tiny = labelled_sample(docs, labels, "toxic", 1000, most_chars=1)
    assert sorted(tiny["label"]) == [0, 1]


def test_junk_has_low_quality(spark, make_docs, odd_rows):
    draw, rows, truth = random.Random(2), [], {}
    for n in range(300):
        text, truth[n] = _sentence(draw), int(n % 3 > 0)
        if not truth[n]:
            text = " ".join(f"{w}$$$" for w in text.split()) if n % 2 else f"{text.split()[0]} " * 40
        rows.append((n, text))
    labels = spark.createDataFrame([*truth.items()], "doc_id bigint, quality int")
    got = classify_quality(make_docs([*rows, *((5000 + n, r[1]) for n, r in enumerate(odd_rows))]), labels).collect()
    assert _measure(got, truth) > 0.97


def test_classifiers_without_labels_or_documents(spark, make_docs):
    none = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    docs = make_docs([(1, "a b"), (2, None)])
    assert classify_toxicity(docs, none).count() == classify_quality(docs, none).count() == 2
    assert classify_toxicity(docs.limit(0), none).count() == 0


@pytest.fixture(scope="module")
def scored(make_docs, odd_rows):
    draw = random.Random(3)
    rows = [(n, _sentence(draw, draw.randint(1, 60))) for n in range(300)] + [(5000 + n, r[1]) for n, r in enumerate(odd_rows)]
    docs = make_docs(rows)
    return {i: t or "" for i, t in rows}, language_model.score_texts(docs).collect()


def test_base_scores_are_exact(scored):
    texts, rows = scored
    counts = Counter(w for r in rows if not r["held_out"] for w in language_model.tokens(texts[r["doc_id"]]))
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        words = language_model.tokens(texts[r["doc_id"]])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert abs(r["base_score"] - base) < 1e-6 * max(1, abs(base)) and r["score"] < 0


def test_many_texts_are_cut_at_once(odd_rows):
    texts = [r[1] or "" for r in odd_rows] + ["", " ", "\t a B\x0b\x0cc\x1c\x85  É ", "x", "".join(map(chr, range(300)))]
    slices = list(language_model.slices(pa.array(texts), 20))
    assert len(slices) > 1 and [t for some in slices for t in some.to_pylist()] == texts
    for some in (*slices, pa.array(texts)):
        expected = [language_model.tokens(t) for t in some.to_pylist()]
        words, starts = language_model.cut_texts(some)
        assert words.to_pylist() == [w for of_text in expected for w in of_text]
        assert starts.tolist() == [sum(map(len, expected[:n])) for n in range(len(expected))]


def test_the_end_of_a_text_is_counted_however_rare(make_docs):
    training, held = ([i for i in range(100) if _is_held_out(i) == out] for out in (False, True))
    rows = {r["held_out"]: r for r in language_model.score_texts(make_docs([(training[0], "a b"), (held[0], "a")])).collect()}
    assert (rows[True]["n_known"], rows[True]["train_tokens"]) == (2, 3)
    assert rows[True]["base_score"] == pytest.approx(2 * math.log10(1.1 / 3.4))
    alone = language_model.score_texts(make_docs([(held[0], "a")])).first()
    assert (alone["n_tokens"], alone["n_known"], alone["train_tokens"]) == (2, 0, 0)


def test_probabilities_add_up(make_docs):
    numbers, counts = np.array([1, 2, 5 * language_model.UNITS + 7]), np.array([5.0, 3.0, 9.0])
    model = language_model.UnitModel.train(numbers, counts, steps=200, batch=64)
    table = 10.0 ** model.log10_table().astype(float).reshape(-1, language_model.UNITS)
    assert np.allclose(table.sum(1), 1, atol=1e-4)
    assert table[5, 7] > 0.5  # what always follows a pair of units gets likely
    assert language_model.score_texts(make_docs([(1, "a")]).limit(0)).count() == 0


def test_unseen_words_share_their_probability():
    """All words of up to two bytes are gone through; longer ones have what is left of each unit."""
    pairs = np.zeros((256, 256))
    spelling = language_model.Spelling(pairs, [language_model.END, b"a", b"bc"])
    letters = [bytes([b]) for b in range(256) if bytes([b]).lower() == bytes([b]) and not bytes([b]).isspace()]
    words = [w for w in (*letters, *(a + b for a in letters for b in letters)) if w not in (b"a", b"bc")]
    sums = Counter()
    for word, log in zip(words, spelling.log10(words), strict=True):
        sums[language_model._ending_unit(word)] += 10**log
    assert len(sums) == language_model.ENDING_UNITS and max(sums.values()) < 1


def test_invented_strings_are_less_likely_than_rare_words(make_docs):
    """Many made-up words seen once don't make a made-up string that nobody wrote as likely as a word seen often."""
    draw = random.Random(6)
    once = ["".join(draw.choices("aeioulmnrst", k=8)) + "ka" for _ in range(3000)]
    rows = [(n, " ".join([*once[n * 10 : n * 10 + 10], *(["solmika"] if n % 10 == 0 else []), *(f"w{i}" for i in range(100))])) for n in range(300)]
    rows += [(i, t) for i in range(2000, 2100) for t in ("solmika", "zqxvjwka")]
    got = language_model.score_texts(make_docs(rows[:300] + [r for r in rows[300:] if _is_held_out(r[0])])).collect()
    scores = {(r["n_known"], r["score"]) for r in got if r["doc_id"] >= 2000}
    known, invented = ({s for n, s in scores if n == k} for k in (2, 1))
    assert known and invented and min(known) > max(invented) + 2


def _is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def test_context_tells_words_of_one_ending_apart(make_docs):
    """Two made-up words, equally frequent and with one ending, each follow a word of their own."""
    draw = random.Random(7)
    rows = [(n, " ".join(draw.choice(["warm molika", "cold sefika"]) for _ in range(60))) for n in range(200)]
    rows += [(n, " ".join(f"w{draw.randrange(150)}" for _ in range(400))) for n in range(200, 260)]
    # So many frequent words that the two have no units of their own.
    rows += [(n, " ".join(f"w{i}" for i in range(150)) * 90) for n in range(260, 264)]
    held = [i for i in range(1000, 1200) if _is_held_out(i)][:2]
    rows += [(held[0], "warm molika cold sefika"), (held[1], "warm sefika cold molika")]
    scores = {r["doc_id"]: r for r in language_model.score_texts(make_docs(rows)).collect()}
    right, wrong = (scores[i] for i in held)
    assert right["base_score"] == pytest.approx(wrong["base_score"])
    assert right["score"] > wrong["score"] + 1


def test_word_vectors_follow_their_contexts():
    """Words that occur as expected gain nothing; one that sticks to a group of contexts gains there."""
    vectors = np.random.default_rng(3).normal(size=(language_model.GROUPS, language_model.GROUP_DIMENSIONS))
    groups = language_model.ContextGroups(np.zeros(0, np.int64), vectors)
    expected = np.full((2, language_model.GROUPS), 20.0)
    counts = expected.copy()
    counts[1] = 0
    counts[1, 4] = 320
    gains = groups.word_gains(counts, expected)
    assert np.abs(gains[0]).max() < 1e-6 and gains[1].argmax() == 4 and gains[1, 4] > 1
