"""Token counts of a SentencePiece byte-pair model, by merging many pre-tokens at once.

No piece goes on past the end of a word, so a text's tokens are those of its words (pre-tokens). New
pre-tokens of a batch are laid end to end in numpy arrays, and in each round every one of them merges
its pair of the best score, all at the same time, until no neighbours form a piece. The symbols that
are left are the tokens; a character that is no piece counts one for each of its UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from downfield.llm.staging import text_or_empty
from downfield.llm.words import WordValues, chunks

SPACE = "▁"
NO_MERGE = np.float32(np.inf)


class PairMerger:
    """Counts tokens of pre-tokens under the merge order of a SentencePiece byte-pair model."""

    def __init__(self, model: SentencePieceProcessor):
        plain = [
            i
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in score):
            raise ValueError("the model has pieces that go on past the end of a word")
        alphabet = sorted(set("".join(score)))
        symbols = {s: n for n, s in enumerate([*score, *(c for c in alphabet if c not in score)])}
        self.size = len(symbols) + 1  # the last symbol is any character that no piece has
        self.symbol_of = np.full(0x110000, self.size - 1, np.int64)
        for c in alphabet:
            self.symbol_of[ord(c)] = symbols[c]
        self.is_piece = np.zeros(self.size, bool)
        self.is_piece[: len(score)] = True

        pairs = sorted(
            (symbols[p[:k]] * self.size + symbols[p[k:]], symbols[p], -s)
            for p, s in score.items()
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        )
        self.keys = np.array([*(p[0] for p in pairs), np.iinfo(np.int64).max])
        self.merged = np.array([*(p[1] for p in pairs), 0])
        self.rank = np.array([*(p[2] for p in pairs), np.inf], np.float32)
        # A piece is final for its rank if nothing that it can grow into comes before it or with it.
        # All its places in a pre-token can then be merged in one round, else only the first.
        soonest = np.full(self.size, NO_MERGE)
        np.minimum.at(soonest, self.keys[:-1] // self.size, self.rank[:-1])
        np.minimum.at(soonest, self.keys[:-1] % self.size, self.rank[:-1])
        own = np.full(self.size, -NO_MERGE)
        own[self.merged[:-1]] = self.rank[:-1]
        self.final = soonest > own
        absent = "".join(c for c in "\t\n\r" if c not in score)
        alone = f"|[{absent}]" if absent else ""
        self.pre_tokens = re.compile(f"{SPACE}+[^{SPACE}{absent}]*|[^{SPACE}{absent}]+{alone}").findall

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.rank[at], NO_MERGE), self.merged[at]

    def count(self, words: list[str]) -> list[int]:
        """Tokens of each pre-token; none of them is empty."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol = self.symbol_of[chars]
        weight = np.where(self.is_piece[symbol], 1, 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF))
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        # rank and piece of each symbol merged with the next one; the last of a word has no next one
        ends = np.append(word[1:] != word[:-1], True)
        rank, piece = self._pairs(symbol, np.append(symbol[1:], 0))
        rank[ends] = NO_MERGE
        counts = np.zeros(len(words), np.int64)
        while len(word):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            going = np.repeat(best < NO_MERGE, lengths)
            if not going.all():
                counts += np.bincount(word[~going], weight[~going], len(words)).astype(np.int64)
                word, symbol, weight, rank, piece = (a[going] for a in (word, symbol, weight, rank, piece))
                if not len(word):
                    break
                lengths, best = lengths[best < NO_MERGE], best[best < NO_MERGE]
            at = np.flatnonzero(rank == np.repeat(best, lengths))
            # Of places side by side every second one is taken, as the first merge uses up the next symbol.
            run_start = np.append(True, np.diff(at) > 1)
            in_run = np.arange(len(at)) - np.flatnonzero(run_start)[np.cumsum(run_start) - 1]
            first = np.append(True, word[at[1:]] != word[at[:-1]])
            final = self.final[piece[at]]
            at = at[first | (final & final[first][np.cumsum(first) - 1] & (in_run % 2 == 0))]
            symbol[at], weight[at] = piece[at], 1
            rank[at] = rank[at + 1]  # no next symbol stays so
            keep = np.ones(len(word), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            word, symbol, weight, rank, piece = (a[keep] for a in (word, symbol, weight, rank, piece))
            last = np.append(word[1:] != word[:-1], True)
            touched = np.concatenate((at, at[at > 0] - 1))
            touched = touched[~last[touched]]
            rank[touched], piece[touched] = self._pairs(symbol[touched], symbol[touched + 1])
            rank[last] = NO_MERGE
        return counts.tolist()


@lru_cache(maxsize=1)
def _tools(proto: bytes) -> tuple[SentencePieceProcessor, PairMerger, WordValues]:
    """The model and the words counted so far, kept from task to task in a Python worker."""
    model = SentencePieceProcessor(model_proto=proto)
    merger = PairMerger(model)
    return model, merger, WordValues(merger.count)


def token_count(model_path: str, text: Column | str = "text") -> Column:
    """Tokens of a text as the SentencePiece model at ``model_path`` encodes it, without begin and end
    tokens; 0 for null. Only the driver opens the file; tasks get the model's bytes."""
    proto = SentencePieceProcessor(model_file=model_path).serialized_model_proto()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, merger, known = _tools(proto)
        for batch in batches:
            counts = []
            for chunk in chunks(batch):
                words = [merger.pre_tokens(model.normalize(text)) for text in chunk]
                known.learn(words)
                counts += [sum(map(known.__getitem__, w)) for w in words]
            yield pd.Series(counts, dtype="int64")

    return count(text_or_empty(text))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row of ``docs``."""
    counted = docs.select(
        "doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), token_count(model_path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
