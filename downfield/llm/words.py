"""Work on the words of many texts inside Python tasks.

Natural text repeats its words, so whatever depends on one word alone is worked out once, in bulk for
all new words of a few megabytes of text, and looked up afterwards."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np

# Characters of text that are split into words at a time, and words kept with their values; both
# bound memory only.
CHUNK_CHARS = 2_000_000
KNOWN_WORDS = 600_000


def chunks(texts: Iterable[str | None], most: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts, about ``most`` characters at a time; null becomes the empty text."""
    chunk, chars = [], 0
    for text in texts:
        chunk.append(text or "")
        chars += len(chunk[-1])
        if chars >= most:
            yield chunk
            chunk, chars = [], 0
    if chunk:
        yield chunk


class WordValues(dict):
    """Values of words. ``learn`` adds those of words not known yet, and forgets the old ones when they
    are too many; every word of the latest call can be looked up."""

    def __init__(self, evaluate: Callable[[list], Iterable], most: int = KNOWN_WORDS):
        super().__init__()
        self.evaluate, self.most = evaluate, most

    def learn(self, texts_words: Sequence[Sequence]) -> None:
        words = set().union(*texts_words)
        new = words.difference(self)
        if len(self) + len(new) > self.most:
            self.clear()
            new = words
        if new:
            new = list(new)
            self.update(zip(new, self.evaluate(new), strict=True))


class WordRows(WordValues):
    """Words with several numbers each, kept as rows of an array, which has room for more rows so that adding a
    few words doesn't copy all others."""

    def __init__(self, evaluate: Callable[[list], np.ndarray], most: int = KNOWN_WORDS):
        super().__init__(self._add, most)
        self.rows_of, self.rows = evaluate, None

    def _add(self, words: list) -> range:
        new, start = self.rows_of(words), len(self)
        end = start + len(new)
        if self.rows is None or end > len(self.rows):
            rows = np.empty((max(end, 2 * start), *new.shape[1:]), new.dtype)
            if start:
                rows[:start] = self.rows[:start]
            self.rows = rows
        self.rows[start:end] = new
        return range(start, end)

    def of(self, words: Sequence) -> np.ndarray:
        """One row for each of ``words``, which must have been learnt."""
        return self.rows[np.fromiter(map(self.__getitem__, words), np.int64, len(words))]


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process; no word is empty."""
    text = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(text)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
    return mixed(np.add.reduceat(text * powers[place], starts))


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers whose bits all depend on all bits of ``values``."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
