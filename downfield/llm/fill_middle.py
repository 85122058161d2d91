"""Rearranging documents so that a left-to-right model learns to fill in a missing middle.

A document is cut at two of its token ends into prefix, middle and suffix, and written with markers in
the order prefix, suffix, middle or suffix, prefix, middle. Tokens are words of ASCII letters and all
other characters one by one.

The ends of a document's tokens are kept as a compressed set of positions: one container for each span
of 65,536 characters, which is a sorted array, a bitmap or a list of runs, whichever is smallest.
Running totals of the containers' sizes say which one holds the n-th end, and a selection inside it gives
the place, so a text is never divided into a list of tokens. Each container is made from its own piece
of the text, so the memory beside the text stays the same however long that is.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from downfield.llm.words import chunks

SPAN = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class ArrayContainer:
    """Few places: each in two bytes."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.uint16)

    def select(self, n: int) -> int:
        return int(self.places[n])


class BitmapContainer:
    """Many scattered places: one bit for each character of the span."""

    def __init__(self, places: np.ndarray):
        held = np.zeros(SPAN, bool)
        held[places] = True
        self.bits = np.packbits(held)

    def select(self, n: int) -> int:
        up_to = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        byte = int(np.searchsorted(up_to, n, "right"))
        before = int(up_to[byte - 1]) if byte else 0
        return byte * 8 + int(np.flatnonzero(np.unpackbits(self.bits[byte]))[n - before])


class RunContainer:
    """Places in long rows: where each row begins, and how many places come before it."""

    def __init__(self, places: np.ndarray, first_of_run: np.ndarray):
        self.before, self.starts = first_of_run, places[first_of_run]

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.before, n, "right")) - 1
        return int(self.starts[run]) + n - int(self.before[run])


def container(places: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted places below ``SPAN``."""
    first_of_run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    if 2 * len(first_of_run) < min(len(places), SPAN // 16):
        return RunContainer(places, first_of_run)
    return ArrayContainer(places) if len(places) <= SPAN // 16 else BitmapContainer(places)


class TokenEnds:
    """The positions in a text, in code points, at which its tokens end."""

    def __init__(self, text: str):
        self.containers, self.up_to = [], []
        total = 0
        for start in range(0, len(text), SPAN):
            codes = np.frombuffer(text[start : start + SPAN + 1].encode("utf-32-le", "surrogatepass"), np.uint32)
            letter = (codes | 32) - np.uint32(97) < 26
            # A token ends behind every character except between two letters.
            ends = np.ones(min(SPAN, len(codes)), bool)
            inner = len(codes) - 1
            ends[:inner] = ~(letter[:-1] & letter[1:])
            places = np.flatnonzero(ends)
            total += len(places)
            # A span inside one long word has no end at all; its container is never selected from.
            self.containers.append(container(places))
            self.up_to.append(total)

    def __len__(self) -> int:
        return self.up_to[-1] if self.up_to else 0

    def after(self, tokens: int) -> int:
        """Where the first ``tokens`` tokens end; 0 for none."""
        if not tokens:
            return 0
        at = bisect_left(self.up_to, tokens)
        before = self.up_to[at - 1] if at else 0
        return at * SPAN + self.containers[at].select(tokens - 1 - before) + 1


def draws(doc_id: object, seed: int) -> list[int]:
    """Four random numbers of 32 bits that depend on the document's id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]


def rearrange(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) prepared for infilling: doc_id, n (its tokens), form,
    prefix_chars, middle_chars (code points), output.

    ``percent`` of the documents are cut at two random token ends, others stay ``plain``. Of those cut,
    ``suffix_first_percent`` have the form ``spm`` (suffix, prefix, middle), others ``psm``. Texts that are
    null or empty, or already hold a marker, are always plain; null gives an empty output. Rows with the
    same doc_id are cut by the same random numbers, and a null doc_id counts as an empty one. Other
    columns are neither read nor returned."""
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]
    types = [LongType(), StringType(), LongType(), LongType(), StringType()]
    schema = StructType([docs.schema["doc_id"], *map(StructField, names, types)])
    arrow = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def of(doc_id: object, text: str) -> tuple:
        ends = TokenEnds(text)
        n = len(ends)
        one, other, whether, order = draws(doc_id, seed)
        if not text or whether % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, text
        first, second = map(ends.after, sorted((one % (n + 1), other % (n + 1))))
        before, middle, behind = text[:first], text[first:second], text[second:]
        if order % 100 < suffix_first_percent:
            return n, "spm", first, second - first, f"{SUFFIX}{behind}{PREFIX}{before}{MIDDLE}{middle}"
        return n, "psm", first, second - first, f"{PREFIX}{before}{SUFFIX}{behind}{MIDDLE}{middle}"

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in chunks(value.as_py() for value in batch.column("text")):
                ids = batch.column("doc_id").slice(at, len(chunk))
                made = zip(*map(of, ids.to_pylist(), chunk), strict=True)
                yield pa.record_batch([ids, *map(pa.array, made, arrow)], names=["doc_id", *names])
                at += len(chunk)

    return docs.select("doc_id", "text").mapInArrow(convert, schema)


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The original text, from a rearranged one and its form. A cut text holds each marker once, so
    dividing it at the markers gives the parts back."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
    )
