"""Toxicity of texts from a string-kernel support vector machine over sentences.

Two sentences are alike, for the subsequence kernel, if they share characters in the same order: every
three characters that both have within a few places count, less the wider they are spread, and less the
more documents have them. Spaces count too, so phrases of ordinary words are told apart as well as words,
and an insult with characters put between its letters, left out or doubled stays close to the plain one.

The machine is trained on labelled sentences. Those of clean documents are clean throughout; of a toxic
document, the sentences that look most toxic so far are taken as toxic, and chosen anew after each fit.
Kernel values are taken against a fixed set of landmark sentences only (Nystroem's method), which makes
the machine linear; as the kernel counts shared subsequences, its decision is a sum of one learned
weight for every three characters in order. Scoring needs just those weights.

Long sentences are read passage by passage. The score of a document comes from its most toxic passage.
Single letters with spaces between them are read as one word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.labelled import held_out, labelled_sample
from downfield.llm.staging import text_or_empty
from downfield.llm.words import chunks

PASSAGE = 64  # characters of a sentence read at once; the next passage starts half way through
SPREAD = 7  # three characters count as a subsequence if they lie within so many places
DECAY = 0.7
# Places of three characters after the first one, and their weight by how far they are spread.
PLACES = [(a, b, DECAY ** (b + 1)) for a, b in combinations(range(1, SPREAD), 2)]
HASH_BITS = 20  # subsequences share a table of so many bits' weights
NO_WORDS = -2.0  # value of a text without words: far on the clean side
BLOCK = 16_000  # characters worked on at once, few enough for the processor's cache
GAP = "\n" * SPREAD  # stands between sentences, so that no subsequence has letters of two
# An end mark after a single letter doesn't end a sentence: the letters of a word may be set apart by marks.
SENTENCE_END = re.compile(r"[.!?\u2026\u3002\uff01\uff1f](?:(?<=\S\S.)\s+|(?<=[\u3002\uff01\uff1f]))").sub
PUNCTUATION = re.compile(r"[^\w\s]+").sub
SPACED_LETTERS = re.compile(r" (?<= \S )(?=\S )").sub


def split_sentences(text: str) -> list[str]:
    """Lower-case sentences of a text without punctuation, inside words too, and with one space around
    every word. Letters that stand alone side by side make one word, and a word said several times in a
    row counts once."""
    sentences = []
    for line in PUNCTUATION("", SENTENCE_END("\n", text.lower()).replace("_", "")).split("\n"):
        words = line.split()
        if words:
            sentences.append(f" {' '.join([w for w, last in zip(words, ['', *words]) if w != last or len(w) == 1])} ")
    return SPACED_LETTERS("", "\n".join(sentences)).split("\n") if sentences else []


class Passages:
    """The passages of many texts: characters of all sentences in a row, where each passage starts and
    ends, and the text it is from."""

    def __init__(self, texts: Sequence[str]):
        split = [split_sentences(text) for text in texts]
        sentences = [s for some in split for s in some]
        self.chars = np.frombuffer((GAP.join(sentences) + GAP).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, sentences), np.int64, len(sentences))
        starts = np.cumsum(lengths + len(GAP)) - lengths - len(GAP)
        step = PASSAGE // 2
        number = np.maximum(1, -(-(lengths - PASSAGE) // step) + 1)
        sentence = np.repeat(np.arange(len(sentences)), number)
        nth = np.arange(len(sentence)) - np.repeat(np.cumsum(number) - number, number)
        self.starts = starts[sentence] + nth * step
        self.ends = np.minimum(self.starts + PASSAGE, (starts + lengths)[sentence])
        self.text = np.repeat(np.arange(len(texts)), list(map(len, split)))[sentence]

    def values(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each passage's subsequences, scaled so that longer ones aren't more alike."""
        result = np.zeros(len(self.starts))
        for first in range(0, len(self.chars), BLOCK):
            here = slice(*np.searchsorted(self.starts, (first, first + BLOCK)))
            part = self.chars[first : first + BLOCK + PASSAGE + SPREAD]
            sums = np.zeros(max(len(part) - SPREAD, 0) + 1)
            for number, weight in subsequences(part):
                sums[1:] += weights.take(number, mode="clip") * np.float32(weight)
            np.cumsum(sums, out=sums)
            result[here] = sums[self.ends[here] - first] - sums[self.starts[here] - first]
        return result * _scale(self.ends - self.starts)

    def numbers(self, some: np.ndarray) -> np.ndarray:
        """Subsequence numbers of some passages: one row each, a column for each start and arrangement.
        Past the end of a passage they are those of the gap alone."""
        at = self.starts[some, None] + np.arange(PASSAGE + SPREAD)
        rows = self.chars[np.minimum(at, len(self.chars) - 1)]
        found = np.stack([n.reshape(len(some), -1)[:, :PASSAGE] for n, _ in subsequences(rows)], 2)
        past = np.arange(PASSAGE) >= (self.ends - self.starts)[some, None]
        found[past] = GAP_NUMBER
        return found.reshape(len(some), -1)


def _scale(lengths: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(lengths, 8) * sum(w * w for *_, w in PLACES))


def _mixed(chars: np.ndarray, factor: int) -> np.ndarray:
    values = (chars + np.uint32(1)) * np.uint32(factor)
    return (values ^ (values >> np.uint32(15))) * np.uint32(0x2C1B3C6D)


def subsequences(chars: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each arrangement of three places: the subsequence number at every start with SPREAD characters
    after it in the last axis, and its weight. Numbers are hashes of the characters themselves."""
    first, second, third = (_mixed(chars, f) for f in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))
    n = chars.shape[-1] - SPREAD
    for a, b, weight in PLACES if n > 0 else ():
        yield (first[..., :n] + second[..., a : a + n] + third[..., b : b + n]) >> np.uint32(32 - HASH_BITS), weight


GAP_NUMBER = int(next(subsequences(np.full(SPREAD + 1, ord("\n"), np.uint32)))[0][0])


def _fit_machine(inputs: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        inside = signs * (inputs @ weights) < 1
        x, c = inputs[inside], costs[inside]
        new = np.linalg.solve(np.eye(len(weights)) + (x.T * c) @ x, x.T @ (c * signs[inside]))
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _highest(values: np.ndarray, groups: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest values of each group; groups stand in a row."""
    order = np.lexsort((-values, groups))
    sorted_groups = groups[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups)
    return order[rank < most]


@dataclass
class ToxicityModel:
    """``weights`` has one number per subsequence; ``slope`` and ``offset`` turn the value of a document's
    most toxic passage into the log-odds of being toxic."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    @classmethod
    def train(cls, texts: Sequence[str], labels: Sequence[int], landmarks: int = 512, seed: int = 3) -> ToxicityModel:
        random = np.random.default_rng(seed)
        labels = np.asarray(labels, int)
        none = cls(np.zeros(2**HASH_BITS, np.float32), 0.0, 0.0, -3.0)
        if len(set(labels.tolist())) < 2:
            return none
        # The odds come from every fourth document, which the machine hasn't seen.
        apart = np.arange(len(texts)) % 4 == 3
        if len(set(labels[apart].tolist())) < 2 or len(set(labels[~apart].tolist())) < 2:
            apart = np.zeros(len(texts), bool)
        measured = apart if apart.any() else ~apart
        odds_texts, odds_labels = [t for t, m in zip(texts, measured, strict=True) if m], labels[measured]
        texts, labels = [t for t, a in zip(texts, apart, strict=True) if not a], labels[~apart]

        passages = Passages(texts)
        toxic = labels[passages.text] == 1 if len(passages.text) else np.zeros(0, bool)
        if toxic.all() or not toxic.any():
            return none

        # Documents of each label that have a subsequence.
        seen = np.zeros((2, 2**HASH_BITS), np.float32)
        bounds = np.searchsorted(passages.text, np.arange(len(texts) + 1))
        for text, label in enumerate(labels):
            if bounds[text] < bounds[text + 1]:
                chars = passages.chars[passages.starts[bounds[text]] : passages.ends[bounds[text + 1] - 1] + SPREAD]
                for first in range(0, len(chars), BLOCK):
                    seen[label][np.concatenate([n for n, _ in subsequences(chars[first : first + BLOCK + SPREAD])])] += 1
        sizes = np.bincount(labels, minlength=2)
        rarity = np.log((len(texts) + 1) / (seen.sum(0) + 0.5)).astype(np.float32)
        rarity[GAP_NUMBER] = 0
        share = (seen + 2) / (sizes[:, None] + 4)
        values = passages.values((np.log(share[1] / share[0]) * rarity).astype(np.float32))

        clean = np.flatnonzero(~toxic)
        suspects = np.flatnonzero(toxic)

        def most_toxic(most: int) -> np.ndarray:
            return suspects[_highest(values[suspects], passages.text[suspects], most)]

        half = landmarks // 2
        first = most_toxic(1)
        marked = np.concatenate([random.choice(x, min(half, len(x)), replace=False) for x in (first, clean)])
        place_weights = np.tile(np.array([w for *_, w in PLACES], np.float32), PASSAGE)

        def vectors(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            numbers = passages.numbers(some)
            scale = _scale(passages.ends[some] - passages.starts[some]).astype(np.float32)
            return numbers, rarity[numbers] * place_weights * scale[:, None]

        mark_numbers, mark_values = vectors(marked)

        def kernel(some: np.ndarray) -> np.ndarray:
            """Kernel values of some passages with all landmarks, a few landmarks at a time."""
            result = np.zeros((len(some), len(marked)), np.float32)
            parts = [(at, *vectors(some[at : at + 250])) for at in range(0, len(some), 250)]
            for left in range(0, len(marked), 16):
                right = min(left + 16, len(marked))
                table = np.zeros((2**HASH_BITS, 16), np.float32)
                np.add.at(table, (mark_numbers[left:right], np.arange(right - left)[:, None]), mark_values[left:right])
                for at, numbers, value in parts:
                    result[at : at + len(numbers), left:right] = np.matmul(value[:, None], table[numbers])[:, 0, : right - left]
            return result

        axis_values, axes = np.linalg.eigh(kernel(marked).astype(float))
        kept = axis_values > 1e-6 * axis_values[-1]
        to_linear = axes[:, kept] / np.sqrt(axis_values[kept])  # kernel values to Nystroem features

        known: dict[int, np.ndarray] = {}

        def features(some: np.ndarray) -> np.ndarray:
            new = np.array([i for i in some.tolist() if i not in known], np.int64)
            if len(new):
                known.update(zip(new.tolist(), kernel(new), strict=True))
            return np.column_stack((np.stack([known[i] for i in some.tolist()]) @ to_linear, np.ones(len(some))))

        negatives = random.choice(clean, min(2000, len(clean)), replace=False)
        model = none
        for _ in range(4):  # each time with the clean passages that came out worst
            positives = most_toxic(1)
            inputs = np.vstack((features(positives), features(negatives)))
            signs = np.repeat((1.0, -1.0), (len(positives), len(negatives)))
            fitted = _fit_machine(inputs, signs, np.full(len(signs), 30.0))
            weights = np.zeros(2**HASH_BITS)
            np.add.at(weights, mark_numbers, mark_values * (to_linear @ fitted[:-1])[:, None])
            model = cls((weights * rarity).astype(np.float32), float(fitted[-1]), 1.0, 0.0)
            values = passages.values(model.weights) + model.bias
            worst = clean[np.argsort(-values[clean])[:1000]]
            negatives = np.union1d(negatives, worst[values[worst] > -1])
        model.slope, model.offset = _fit_odds(
            np.concatenate([model.document_values(chunk) for chunk in chunks(odds_texts)]), odds_labels
        )
        return model

    def document_values(self, texts: Sequence[str]) -> np.ndarray:
        """Decision value of the most toxic passage of each text; above 0 is toxic."""
        result = np.full(len(texts), NO_WORDS)
        passages = Passages(texts)
        if len(passages.text):
            values = passages.values(self.weights) + self.bias
            starts = np.flatnonzero(np.diff(passages.text, prepend=-1))
            result[passages.text[starts]] = np.maximum.reduceat(values, starts)
        return result

    def scores(self, texts: Sequence[str]) -> list[float]:
        """Probability that each text is toxic."""
        odds = self.slope * self.document_values(texts) + self.offset
        return (1 / (1 + np.exp(-np.clip(odds, -50, 50)))).tolist()


def _fit_odds(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds of label 1, by Newton steps with a little shrinkage."""
    inputs, fit = np.column_stack((values, np.ones(len(values)))), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        slope = inputs.T @ (labels - chance) - 0.01 * fit
        fit = fit + np.linalg.solve((inputs.T * (chance * (1 - chance))) @ inputs + 0.01 * np.eye(2), slope)
    return float(fit[0]), float(fit[1])


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """The model's probability that a text is toxic; null counts as the empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([s for chunk in chunks(batch) for s in model.scores(chunk)], dtype="float64")

    return score(text_or_empty(text))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Train on ``labels`` (doc_id, toxic 0/1), on at most ``per_class`` documents of each label."""
    sample = labelled_sample(docs, labels, "toxic", per_class)
    return ToxicityModel.train(sample["text"], sample["label"])


def classify_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every row of ``docs``: doc_id, held_out, score and predicted (1 from ``threshold``)."""
    model = fit_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return docs.filter(toxicity_score(fit_toxicity(docs, labels)) < threshold)
