"""Language-model scores of texts from a log-bilinear neural model in two steps: first a unit, then the word.

Each word belongs to an output unit. The most frequent words have units of their own, the others
share one by their last two bytes. The model predicts the unit of a word from those of the two words
before it: their vectors, each weighted for its position, add up to a prediction, whose products with
the vectors of all units are turned into probabilities.

Within a shared unit, a word first gets its part of the unit's training tokens, less what words seen once
suggest for words never seen. That is shared among all possible words of the unit by their spelling. Every
word seen often enough also has a vector of its own, whose product with a vector of the context
raises or lowers its part. All probabilities add up to 1.

Both steps are trained by noise-contrastive estimation, on what Spark counts over all training texts. How
often each unit follows each pair of units is a table of bounded size, from which one task trains the
first step. Contexts with similar predictions form a group, and how often each word occurs in each group grows with
the collection: so do the words with vectors, which tasks train side by side, as none depends on another.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.labelled import held_out
from downfield.llm.staging import materialise, text_or_empty

END = b""  # the token after the last word; no word is empty
EDGE = b"\n"  # stands around words when they are spelt; no word has white space in it
WORD_UNITS = 96  # END is the first of them
ENDING_UNITS = 64
UNITS = WORD_UNITS + ENDING_UNITS
GROUPS = 16  # of contexts, for the words within a unit
GROUP_DIMENSIONS = 8
LEAST_SEEN = 4  # times that a word must occur in training texts to get a vector
# Words with a smaller share of the words in a part of the collection don't count towards the most frequent ones.
NOTABLE_SHARE = 1e-4
# A word with at least this share of all tokens is looked up in tasks, so at most its inverse are sent
# there; the counts of other words come by a join.
FREQUENT_SHARE = 1e-6
# Bytes of text that are cut into tokens at a time; bounds memory only.
SLICE_BYTES = 4_000_000
ADDED = 0.1  # added to every count in the base score, and to those of byte pairs
LOG2_10 = math.log2(10)


def tokens(text: str) -> list[bytes]:
    """Words of a text, runs of anything but ASCII white space with A-Z in lower case, and END."""
    words = text.encode().lower().split()
    words.append(END)
    return words


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive texts, about ``most`` bytes at a time."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // most)) + 1
    for start, end in pairwise((0, *cuts.tolist(), len(texts))):
        if start < end:
            yield texts.slice(start, end - start)


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """What ``tokens`` gives for each of ``texts``, one after another, and where each text's tokens start."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # With a space after its last word, a text's last part is the empty one, which is END.
    parts = pc.ascii_split_whitespace(pc.binary_join_element_wise(trimmed, pc.if_else(pc.equal(trimmed, ""), "", " "), ""))
    return parts.flatten().cast(pa.binary()), parts.offsets.to_numpy()[:-1].astype(np.int64)


def _ending_unit(word: bytes) -> int:
    return WORD_UNITS + zlib.crc32(word[-2:]) % ENDING_UNITS


def _ending_units(words: pa.Array) -> np.ndarray:
    endings = pc.binary_slice(words, -2).dictionary_encode()
    return np.array(list(map(_ending_unit, endings.dictionary.to_pylist())), np.int64)[endings.indices.to_numpy()]


def _units(words: pa.Array, own_units: dict[bytes, int]) -> np.ndarray:
    """The unit of each word; ``own_units`` are numbered from 0 in their order."""
    own = pc.index_in(words, pa.array(own_units, pa.binary())).fill_null(-1).to_numpy()
    return np.where(own < 0, _ending_units(words), own)


def _contexts(units: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The two units before each token of consecutive texts, as one number; before a text stands END twice."""
    first, second = np.concatenate(((0, 0), units[:-2])), np.concatenate(((0,), units[:-1]))
    first = first[: len(units)]
    first[starts] = 0
    return first * UNITS + second


def frequent_words(texts: DataFrame, most: int) -> list[bytes]:
    """About the ``most`` most frequent words of ``texts`` (text), END left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch.column("text")):
                words, _ = cut_texts(some)
                values, n = words.value_counts().flatten()
                notable = pc.and_(pc.not_equal(values, END), pc.greater_equal(n, (len(words) - len(some)) * NOTABLE_SHARE))
                yield pa.record_batch([values.filter(notable), n.filter(notable)], ["word", "n"])

    counted = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r["word"]) for r in counted.orderBy(F.desc("n"), "word").limit(most).collect()]


def count_trigrams(texts: DataFrame, own_units: dict[bytes, int]) -> DataFrame:
    """How often each unit follows each pair of units in ``texts`` (text): trigram, n. There are at most
    UNITS ** 3 rows, and no task sends more than that."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(UNITS**3, np.int64)
        for batch in batches:
            for some in slices(batch.column("text")):
                words, starts = cut_texts(some)
                units = _units(words, own_units)
                np.add.at(counts, _contexts(units, starts) * UNITS + units, 1)
        some = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(some), pa.array(counts[some])], ["trigram", "n"])

    return texts.mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))


def count_words(texts: DataFrame, own_units: dict[bytes, int], groups: np.ndarray) -> DataFrame:
    """How often each token occurs in ``texts`` (text), in all and in each group of contexts: word, n, g0, g1
    and so on. ``groups`` has the group of every pair of units."""
    names = [f"g{g}" for g in range(GROUPS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Larger slices repeat fewer words, which are summed afterwards.
            for some in slices(batch.column("text"), 2 * SLICE_BYTES):
                words, starts = cut_texts(some)
                words = words.dictionary_encode()
                at = words.indices.to_numpy()
                units = _units(words.dictionary, own_units)[at]
                counts = np.zeros((len(words.dictionary), GROUPS), np.int32)
                np.add.at(counts.reshape(-1), at.astype(np.int64) * GROUPS + groups[_contexts(units, starts)], 1)
                yield pa.record_batch([words.dictionary, *map(pa.array, counts.T.copy())], ["word", *names])

    counted = texts.mapInArrow(count, "word binary, " + ", ".join(f"{name} int" for name in names))
    summed = counted.groupBy("word").agg(*[F.sum(name).alias(name) for name in names])
    return summed.select("word", sum((F.col(name) for name in names[1:]), F.col(names[0])).alias("n"), *names)


def _spelt(words: pa.Array) -> np.ndarray:
    """The bytes of all ``words``, with EDGE around every word."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), EDGE)[0].as_py()
    return np.frombuffer(EDGE + joined + EDGE, np.uint8)


def count_byte_pairs(words: DataFrame) -> np.ndarray:
    """How often each byte stands before each other one in ``words`` (word), with EDGE around every word:
    one row for each second byte."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256**2, np.int64)
        for batch in batches:
            text = _spelt(batch.column("word")).astype(np.int64)
            counts += np.bincount(text[1:] * 256 + text[:-1], minlength=256**2)
        some = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(some), pa.array(counts[some])], ["pair", "n"])

    pairs = np.zeros(256**2)
    for r in words.select("word").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[r["pair"]] = r["n"]
    return pairs.reshape(256, 256)


class Spelling:
    """Probabilities of all possible words within their ending units. Words are spelt from their last byte
    to the first, each byte drawn by the one after it, so those of a unit have a sum that the last two
    bytes tell. Words with units of their own are left out."""

    def __init__(self, pairs: np.ndarray, own: Iterable[bytes]):
        possible = np.array([bytes([b]).lower() == bytes([b]) and not bytes([b]).isspace() for b in range(256)])
        possible[EDGE[0]] = True
        chances = np.where(possible, pairs + ADDED, 0)
        chances[EDGE[0], EDGE[0]] = 0  # no word is empty
        chances /= chances.sum(1, keepdims=True)
        with np.errstate(divide="ignore"):
            self.logs = np.log10(chances)
        sums = np.zeros(ENDING_UNITS)
        letters = [b for b in np.flatnonzero(possible).tolist() if b != EDGE[0]]
        for last in letters:
            for before in (EDGE[0], *letters):
                ending = bytes([last]) if before == EDGE[0] else bytes([before, last])
                sums[_ending_unit(ending) - WORD_UNITS] += chances[EDGE[0], last] * chances[last, before]
        own = pa.array([w for w in own if w != END], pa.binary())
        np.subtract.at(sums, _ending_units(own) - WORD_UNITS, 10 ** self._logs(own))
        self.log_sums = np.log10(sums)

    def _logs(self, words: pa.Array) -> np.ndarray:
        if not len(words):
            return np.zeros(0)
        text = _spelt(words)
        lengths = pc.binary_length(words).to_numpy().astype(np.int64) + 1
        return np.add.reduceat(self.logs[text[1:], text[:-1]], np.cumsum(lengths) - lengths)

    def log10(self, words: pa.Array | Sequence[bytes]) -> np.ndarray:
        """log10 of the part that each word has of all possible words of its ending unit."""
        words = words if isinstance(words, pa.Array) else pa.array(words, pa.binary())
        return self._logs(words) - self.log_sums[_ending_units(words) - WORD_UNITS]


@dataclass
class UnitModel:
    """The log-bilinear model over units: vectors of the units as context and as prediction, weights of
    the two context positions, and a bias for each unit."""

    context: np.ndarray
    position: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        trigrams: np.ndarray,
        counts: np.ndarray,
        dimensions: int = 24,
        steps: int = 1000,
        batch: int = 2048,
        noise: int = 16,
        rate: float = 0.05,
        seed: int = 11,
    ) -> UnitModel:
        """Noise-contrastive estimation: tell units that follow a context in the texts from units drawn
        by their frequency alone. Examples are drawn in proportion to ``counts``."""
        random = np.random.default_rng(seed)
        order = np.argsort(trigrams)
        trigrams, counts = trigrams[order], counts[order]
        share = np.bincount(trigrams % UNITS, counts, UNITS) + 1
        share = share / share.sum()
        model = cls(
            random.normal(0, 0.1, (UNITS, dimensions)),
            np.ones((2, dimensions)),
            random.normal(0, 0.1, (UNITS, dimensions)),
            np.log(share),
        )
        parameters = (model.context, model.position, model.output, model.bias)
        squares = [np.full_like(p, 1e-3) for p in parameters]
        reached, shares_reached = np.cumsum(counts), np.cumsum(share)
        log_noise = np.log(noise * share)
        each = np.arange(batch)
        for step in range(steps if len(trigrams) else 0):
            drawn = trigrams[np.searchsorted(reached, random.random(batch) * reached[-1], "right")]
            before = np.stack((drawn // UNITS**2, drawn // UNITS % UNITS))
            units = np.searchsorted(shares_reached, random.random((batch, noise + 1)) * shares_reached[-1], "right")
            units[:, 0] = drawn % UNITS
            inputs = model.context[before]
            predicted = (inputs * model.position[:, None]).sum(0)
            outputs = model.output[units]
            odds = np.einsum("bd,bkd->bk", predicted, outputs) + model.bias[units] - log_noise[units]
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            error[:, 0] -= 1
            error /= batch
            # Sum errors by unit in a matrix first, so that gradients are matrix products.
            by_unit = np.bincount((each[:, None] * UNITS + units).ravel(), error.ravel(), batch * UNITS).reshape(batch, UNITS)
            back = by_unit @ model.output
            context = np.zeros_like(model.context)
            for place in (0, 1):
                np.add.at(context, before[place], back * model.position[place])
            gradients = (context, (inputs * back).sum(1), by_unit.T @ predicted, by_unit.sum(0))
            pace = rate * (1 - step / steps)
            for parameter, square, gradient in zip(parameters, squares, gradients, strict=True):
                square *= 0.99
                square += 0.01 * gradient**2
                parameter -= pace * gradient / (np.sqrt(square) + 1e-4)
        return model

    def log10_table(self) -> np.ndarray:
        """log10 probability of every trigram's last unit after its first two, by matrix products over all
        pairs of units; the units after a pair add up to 1."""
        first, second = self.context * self.position[0], self.context * self.position[1]
        table = np.empty((UNITS, UNITS, UNITS), np.float32)
        for unit in range(UNITS):
            odds = (first[unit] + second) @ self.output.T + self.bias
            odds -= odds.max(1, keepdims=True)
            table[unit] = (odds - np.log(np.exp(odds).sum(1, keepdims=True))) / math.log(10)
        return table.ravel()

    def group_contexts(self, trigrams: np.ndarray, counts: np.ndarray) -> ContextGroups:
        """Put pairs of units that predict alike into one group, by k-means weighted with their counts."""
        weights = np.bincount(trigrams // UNITS, counts, UNITS**2) + 1e-6
        weights /= weights.sum()
        first, second = self.context * self.position[0], self.context * self.position[1]
        predicted = (first[:, None] + second).reshape(UNITS**2, -1)
        share = np.exp(self.bias - self.bias.max())
        share /= share.sum()
        # Distances are differences between the predictions for all units, each weighted by its share.
        outputs = (self.output - share @ self.output) * np.sqrt(share)[:, None]
        predicted = (predicted - weights @ predicted) @ np.linalg.svd(outputs, full_matrices=False)[2].T * np.linalg.svd(outputs, compute_uv=False)
        spread, directions = np.linalg.eigh((predicted * weights[:, None]).T @ predicted)
        points = predicted @ directions[:, ::-1][:, :GROUP_DIMENSIONS] / math.sqrt(max(spread[-1], 1e-12))
        centres = points[np.random.default_rng(5).choice(UNITS**2, GROUPS, False, weights)]
        for _ in range(20):
            groups = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
            sizes = np.bincount(groups, weights, GROUPS)
            sums = np.stack([np.bincount(groups, weights * column, GROUPS) for column in points.T], 1)
            centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1e-300)[:, None], centres)
        return ContextGroups(groups, centres)


@dataclass
class ContextGroups:
    """The group of every pair of units, and a vector for each group."""

    of_pair: np.ndarray
    vectors: np.ndarray

    def word_gains(self, counts: np.ndarray, expected: np.ndarray, noise: int = 8, ridge: float = 2.0) -> np.ndarray:
        """By how much (natural logarithm) each group of contexts makes each word likelier than its frequency in its unit does.

        ``counts`` has a row for each word with its occurrences by group, and ``expected`` those that its frequency
        suggests. Noise-contrastive estimation tells the occurrences from ``noise`` times the expected ones.
        Each word's vector is found by Newton's method, many words at a time."""
        contexts = np.column_stack((self.vectors, np.ones(GROUPS)))
        size = contexts.shape[1]
        squares = (contexts[:, :, None] * contexts[:, None]).reshape(GROUPS, -1)
        vectors = np.zeros((len(counts), size))
        for _ in range(6):
            real = 1 / (1 + noise * np.exp(-np.clip(vectors @ contexts.T, -5, 5)))
            slope = (counts * (1 - real) - noise * expected * real) @ contexts - ridge * vectors
            bend = (((counts + noise * expected) * real * (1 - real)) @ squares).reshape(-1, size, size) + ridge * np.eye(size)
            vectors += np.clip(np.linalg.solve(bend, slope[:, :, None])[:, :, 0], -2, 2)
        return np.clip(vectors @ contexts.T, -5, 5)


def fit_units(trigrams: DataFrame) -> tuple[UnitModel, ContextGroups]:
    """Train the model on counted trigrams, and group contexts by it. The table is bounded, so one task can hold
    it; the driver gets only the results."""

    def train(numbers: np.ndarray, counts: np.ndarray) -> tuple[UnitModel, ContextGroups]:
        model = UnitModel.train(numbers, counts)
        return model, model.group_contexts(numbers, counts)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
        for batch in batches:
            for parts, name in zip(columns, ("trigram", "n"), strict=True):
                parts.append(batch.column(name).to_numpy())
        numbers, counts = map(np.concatenate, columns)
        yield pa.record_batch([pa.array([pickle.dumps(train(numbers, counts.astype(float)))])], ["model"])

    fitted = trigrams.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else train(np.zeros(0, np.int64), np.zeros(0))


@dataclass
class WordParts:
    """What part of its ending unit each word has, whatever the context: ``sizes`` and ``single`` are the tokens
    of each unit and its words seen once, by which words never seen are judged."""

    sizes: np.ndarray
    single: np.ndarray
    spelling: Spelling

    def log10(self, words: pa.Array, counts: np.ndarray | int) -> np.ndarray:
        """log10 of the parts of ``words``, seen ``counts`` times; those of all possible words of a unit add up to 1."""
        at = _ending_units(words) - WORD_UNITS
        unseen = np.where(self.sizes > 0, (self.single + 0.5) / (self.sizes + 1), 1)[at]
        with np.errstate(divide="ignore"):
            seen = np.log10((1 - unseen) * counts / np.maximum(self.sizes, 1)[at])
        return np.logaddexp2((np.log10(unseen) + self.spelling.log10(words)) * LOG2_10, seen * LOG2_10) / LOG2_10


def fit_words(counts: DataFrame, parts: WordParts, in_groups: np.ndarray, groups: ContextGroups) -> DataFrame:
    """Train the vectors of the words in ``counts``: word, n, part (log10) and gains, the log10 by which each group
    of contexts changes the part, null for words seen less than LEAST_SEEN times. ``in_groups`` has
    the tokens of each ending unit by group."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column("word"), batch.column("n").to_numpy()
            often = n >= LEAST_SEEN
            at = _ending_units(words)[often] - WORD_UNITS
            by_group = np.column_stack([batch.column(f"g{g}").to_numpy()[often] for g in range(GROUPS)])
            expected = in_groups[at] * (n[often] / parts.sizes[at])[:, None]
            gains = (groups.word_gains(by_group, expected) / math.log(10)).astype(np.float32)
            ends = np.concatenate(((0,), np.cumsum(often) * GROUPS)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(gains.ravel()), mask=pa.array(~often))
            yield pa.record_batch([words, batch.column("n"), pa.array(parts.log10(words, n)), lists], ["word", "n", "part", "gains"])

    return counts.mapInArrow(fit, "word binary, n long, part double, gains array<float>")


def score_texts(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with a model of those not held out (one in ``folds`` is):
    doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``score`` is the model's log10 probability of the text and ``base_score`` that of word frequencies
    alone. Null texts count as empty, which have the one token END."""
    rows = docs.select("doc_id", held_out("doc_id", folds, 0).alias("held_out"), text_or_empty().alias("text"))
    training = rows.filter(~F.col("held_out")).select("text")
    own_units = {w: n for n, w in enumerate([END, *frequent_words(training, WORD_UNITS - 1)])}
    model, groups = fit_units(materialise(count_trigrams(training, own_units), "unit-trigrams"))
    counts = materialise(count_words(training, own_units, groups.of_pair), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    base_total = math.log10(total + ADDED * (distinct + 1))

    is_own = F.col("word").isin([bytearray(w) for w in own_units])
    own_counts = {bytes(r["word"]): r["n"] for r in counts.filter(is_own).select("word", "n").collect()}
    shared = counts.filter(~is_own)
    ending = F.crc32(F.expr("substring(word, greatest(octet_length(word) - 1, 1), 2)")) % ENDING_UNITS
    single, in_groups = np.zeros(ENDING_UNITS), np.zeros((ENDING_UNITS, GROUPS))
    sums = [F.sum(f"g{g}") for g in range(GROUPS)]
    for at, once, *tokens_in in shared.groupBy(ending).agg(F.count(F.when(F.col("n") == 1, 1)), *sums).collect():
        single[at], in_groups[at] = once, tokens_in
    parts = WordParts(in_groups.sum(1), single, Spelling(count_byte_pairs(shared), own_units))
    words_known = materialise(fit_words(shared, parts, in_groups, groups), "word-vectors")

    # What the gains of a unit's words add to the sum of their parts, by which all are divided again.
    added = [F.sum(F.pow(F.lit(10.0), "part") * (F.pow(F.lit(10.0), F.col("gains")[g]) - 1)) for g in range(GROUPS)]
    log_sums = np.zeros((UNITS, GROUPS))
    for at, *more in words_known.filter("gains IS NOT NULL").groupBy(ending).agg(*added).collect():
        log_sums[WORD_UNITS + at] = np.log10(1 + np.array(more))

    is_frequent = F.col("n") >= max(total * FREQUENT_SHARE, 2)
    found = words_known.filter(is_frequent).withColumn("gains", F.coalesce("gains", F.array_repeat(F.lit(0.0).cast("float"), GROUPS))).toArrow()
    # What tasks look up: words with units of their own, frequent ones, and a last row for all others.
    looked_up = pa.concat_arrays([pa.array(own_units, pa.binary()), found["word"].combine_chunks().cast(pa.binary())])
    own, no_gains = len(own_units), np.zeros((1, GROUPS), np.float32)
    looked_up_units = np.concatenate((np.arange(own), _ending_units(looked_up[own:]), (0,)))
    looked_up_parts = np.concatenate((np.zeros(own), found["part"].to_numpy(), (0,)))
    looked_up_base = np.log10(np.concatenate(([own_counts.get(w, 0) for w in own_units], found["n"].to_numpy(), (0,))) + ADDED)
    gains = np.concatenate((no_gains.repeat(own, 0), found["gains"].combine_chunks().flatten().to_numpy().reshape(-1, GROUPS), no_gains))

    unknown_ends = 0 if END in own_counts else 1  # in each text, if there was nothing to learn from

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.log10_table()
        for batch in batches:
            done = 0
            for some in slices(batch.column("text")):
                words, starts = cut_texts(some)
                at = pc.index_in(words, looked_up).fill_null(-1).to_numpy()
                at_rare = np.flatnonzero(at < 0)
                rare = words.take(pa.array(at_rare))
                units, values = looked_up_units[at], looked_up_parts[at]
                rare_parts = parts.log10(rare, 0)
                units[at_rare], values[at_rare] = _ending_units(rare), rare_parts
                contexts = _contexts(units, starts)
                group = groups.of_pair[contexts]
                values += table[contexts * UNITS + units]
                values += gains[at, group] - log_sums[units, group]
                n_tokens = np.diff(starts, append=len(words))
                rare_ends = np.searchsorted(at_rare, np.append(starts, len(words))).astype(np.int32)
                results = (
                    n_tokens,
                    n_tokens - np.diff(rare_ends) - unknown_ends,
                    np.add.reduceat(looked_up_base[at], starts) - n_tokens * base_total,
                    np.add.reduceat(values, starts),
                )
                of_rare = (rare, pa.array(rare_parts.astype(np.float32)), pa.array(group[at_rare].astype(np.int8)))
                lists = [pa.ListArray.from_arrays(pa.array(rare_ends), values) for values in of_rare]
                yield pa.record_batch(
                    [batch.column(n).slice(done, len(some)) for n in ("doc_id", "held_out", "row")] + [*map(pa.array, results), *lists],
                    ["doc_id", "held_out", "row", "n_tokens", "n_known", "base", "score", "rare", "parts", "groups"],
                )
                done += len(some)

    numbered = rows.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("row", F.monotonically_increasing_id())
    scored = materialise(
        numbered.mapInArrow(
            score,
            "doc_id long, held_out boolean, row long, n_tokens long, n_known long, base double, score double, "
            "rare array<binary>, parts array<float>, groups array<tinyint>",
        ),
        "scored-texts",
    )
    # Words that tasks didn't know were scored as unseen; here those with a count are put right.
    gain = F.coalesce(F.col("gains")[F.col("rare.groups").cast("int")], F.lit(0.0))
    corrections = (
        scored.select("row", F.explode(F.arrays_zip("rare", "parts", "groups")).alias("rare"))
        .withColumn("word", F.col("rare.rare"))
        .join(words_known.filter(~is_frequent), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.col("part") - F.col("rare.parts") + gain).alias("more_score"),
            F.sum(F.log10(F.col("n") + ADDED) - math.log10(ADDED)).alias("more_base"),
        )
    )

    def plus(column: str, more: str) -> Column:
        return F.col(column) + F.coalesce(F.col(more), F.lit(0))

    return scored.drop("rare", "parts", "groups").join(corrections, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        plus("n_known", "more_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"),
        plus("score", "more_score").alias("score"),
    )
