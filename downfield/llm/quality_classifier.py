"""Document quality from learned word and character n-gram vectors.

Every word and every run of 3 to 5 characters in it is hashed to a row of a table of vectors. A
document is the average of the vectors of all its words and n-grams, and a softmax layer turns it into
the probability of good quality. Table and layer are trained together by stochastic gradient descent
on a bounded sample of labelled documents. A word that repeats the one before it adds one more
feature, the same for all words, by which texts that stutter are known.

The score of a document needs only the sum over its features of their vectors' products with the
layer, so scoring a word once serves all its repetitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.labelled import held_out, labelled_sample
from downfield.llm.staging import text_or_empty
from downfield.llm.words import WordRows, chunks

BUCKETS = 1 << 17
REPEATED_WORD = BUCKETS  # the row after the hashed ones
NGRAMS = (3, 4, 5)
# Texts with fewer features than this lean towards the score of the empty text.
FEW_FEATURES = 20
PRIME = np.uint64(1_099_511_628_211)


def _features(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The feature rows of all words, and for each the position of its word."""
    text = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    ends = np.cumsum(lengths)
    room = ends[word] - np.arange(len(text))  # bytes from here to the end of the word
    value, rows, owners = np.zeros(len(text), np.uint64), [], []
    for n in range(1, max(NGRAMS) + 1):
        value = value[: len(text) - n + 1] * PRIME + text[n - 1 :]
        if n in NGRAMS:
            inside = room[: len(value)] >= n
            rows.append(value[inside] + np.uint64(n))
            owners.append(word[: len(value)][inside])
    # The word as a whole: a sum over its bytes weighted by powers of the prime.
    place = np.arange(len(text)) - (ends - lengths)[word]
    powers = np.cumprod(np.full(int(lengths.max()), PRIME, np.uint64))
    rows.append(np.add.reduceat(text * powers[place], ends - lengths))
    owners.append(np.arange(len(words)))
    hashed = np.concatenate(rows)
    hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 17)
    return hashed.astype(np.int64), np.concatenate(owners)


def _split(text: str | None) -> list[bytes]:
    """Words of a text: runs of anything but ASCII white space, in UTF-8."""
    return (text or "").encode().split()


def _repeats(words: Sequence[bytes]) -> int:
    return sum(map(bytes.__eq__, words, words[1:]))


@dataclass
class QualityModel:
    """``value`` holds for each feature row the product of its vector with the layer, good minus bad."""

    value: np.ndarray
    bias: float

    @classmethod
    def train(
        cls, texts: Sequence[str], labels: Sequence[int], dimensions: int = 8, epochs: int = 4, rate: float = 0.5, seed: int = 7
    ) -> QualityModel:
        random = np.random.default_rng(seed)
        vectors = random.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS + 1, dimensions)).astype(np.float32)
        layer, bias = np.zeros((2, dimensions), np.float32), np.zeros(2, np.float32)
        examples = []
        for text, label in zip(texts, labels, strict=True):
            if words := _split(text):
                rows = np.append(_features(words)[0], np.full(_repeats(words), REPEATED_WORD))
                rows, counts = np.unique(rows, return_counts=True)
                examples.append((rows, (counts / (counts.sum() + FEW_FEATURES)).astype(np.float32), int(label)))
        steps, step = epochs * len(examples), 0
        for _ in range(epochs):
            for k in random.permutation(len(examples)):
                rows, parts, label = examples[k]
                pace = rate * (1 - step / steps)
                step += 1
                mean = parts @ vectors[rows]
                odds = layer @ mean + bias
                chance = np.exp(odds - odds.max())
                error = chance / chance.sum()
                error[label] -= 1
                error *= pace
                back = error @ layer
                layer -= np.outer(error, mean)
                bias -= error
                vectors[rows] -= parts[:, None] * back * len(rows) ** 0.5
        return cls(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))

    def word_values(self, words: Sequence[bytes]) -> np.ndarray:
        """For each word the sum of its features' values, and their number."""
        rows, owners = _features(words)
        sums = np.bincount(owners, self.value[rows], len(words))
        return np.column_stack((sums, np.bincount(owners, minlength=len(words))))

    def scores(self, texts: Sequence[str], known: WordRows) -> list[float]:
        """Probability of good quality of each text. A text without words gets that of the bias alone."""
        split = [_split(text) for text in texts]
        known.learn(split)
        scores = []
        for words in split:
            value, count = known.of(words).sum(0) if words else (0.0, 0)
            repeats = _repeats(words)
            value, count = value + repeats * self.value[REPEATED_WORD], count + repeats
            scores.append(float(1 / (1 + np.exp(-(value / (count + FEW_FEATURES) + self.bias)))))
        return scores


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """The model's probability that a text is of good quality; null counts as the empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordRows(model.word_values)
        for batch in batches:
            yield pd.Series([s for chunk in chunks(batch) for s in model.scores(chunk, known)], dtype="float64")

    return score(text_or_empty(text))


def classify_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500, threshold: float = 0.5) -> DataFrame:
    """Train on ``labels`` (doc_id, quality 0/1) and score every row of ``docs``: doc_id, held_out, score
    and predicted (1 from ``threshold``). At most ``per_class`` documents of each label are trained on."""
    sample = labelled_sample(docs, labels, "quality", per_class)
    model = QualityModel.train(sample["text"], sample["label"])
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
