"""SentencePiece encoding and decoding by a streaming Viterbi search.

The best segmentation of a text into pieces is the one with the highest sum of log-probabilities. The
search keeps only a window as long as the longest piece: as soon as all paths that can still win
share a boundary, everything before it is committed and forgotten, so texts of any length need the
same memory. A space starts a piece and never stands inside one, so paths always meet before a
space; what lies between two such places is searched once for each distinct word.

Model files of the byte-pair kind hold merge ranks in place of log-probabilities. Frequencies of
pieces fall about as the inverse of their rank, so a piece of rank r gets the score -ln(r + 1).
Characters without a piece are written as byte pieces, and any text is decoded exactly as it was.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from downfield.llm.staging import text_or_empty
from downfield.llm.words import WordValues, chunks

SPACE = "▁"
BYTE_SCORE = -20.0
UNREACHED = -math.inf
# Keys of a node of the piece tree beside its characters.
SCORE, PIECE = 0, 1
# A run of spaces and the word after it.
SPACED_WORDS = re.compile(" +[^ ]*|[^ ]+").findall


class PieceCodec:
    """Encodes and decodes with the pieces of one SentencePiece model."""

    def __init__(self, model: SentencePieceProcessor):
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        pieces: dict[str, tuple[float, int]] = {}
        scores = [model.get_score(i) for i in range(model.get_piece_size())]
        ranked = min(scores) < -1000  # merge ranks; log-probabilities never get that low
        for i, score in enumerate(scores):
            piece = model.id_to_piece(i).replace(SPACE, " ")
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                pieces[piece] = (-math.log(1 - score) if ranked else score, i)
                self.bytes_of.append(piece.encode())
        self.longest = max(map(len, pieces), default=1)
        # A tree of the pieces by character. Each node holds the score and id of the piece that ends there.
        self.tree: dict = {}
        for piece, (score, i) in pieces.items():
            node = self.tree
            for char in piece:
                node = node.setdefault(char, {SCORE: UNREACHED, PIECE: -1})
            node[SCORE], node[PIECE] = score, i

    def segment(self, text: str) -> Iterator[int]:
        """Piece ids of ``text``, each given out as soon as no continuation can change it."""
        tree, longest = self.tree, self.longest
        # For each place of the window, counted from ``done``: the best score of a path to it, where the
        # last piece of that path starts, and the piece (-1: one character as bytes).
        score, start_of, piece_of = [0.0], [0], [-1]
        done = 0
        for block in range(0, len(text), longest):
            upto = min(block + longest, len(text))
            more = min(upto + longest, len(text)) - done + 1 - len(score)
            score += [UNREACHED] * more
            start_of += [0] * more
            piece_of += [-1] * more
            for start in range(block, upto):
                place = start - done
                here, node = score[place], tree
                for char in text[start : start + longest]:
                    node = node.get(char)
                    if node is None:
                        break
                    place += 1
                    if here + node[SCORE] > score[place]:
                        score[place], start_of[place], piece_of[place] = here + node[SCORE], start, node[PIECE]
                place = start - done + 1
                if score[place] == UNREACHED:
                    score[place], start_of[place] = here + BYTE_SCORE * len(text[start].encode()), start
            if upto < len(text):  # commit what all open paths share
                open_ends = {end for end in range(upto, done + len(score)) if score[end - done] > UNREACHED}
                while len(open_ends) > 1:
                    last = max(open_ends)
                    open_ends.remove(last)
                    open_ends.add(start_of[last - done])
                end = open_ends.pop()
            else:
                end = upto
            yield from self._path(text, done, end, start_of, piece_of)
            del score[: end - done], start_of[: end - done], piece_of[: end - done]
            done = end

    def _path(self, text: str, done: int, end: int, start_of: list[int], piece_of: list[int]) -> list[int]:
        ids: list[int] = []
        while end > done:
            start, piece = start_of[end - done], piece_of[end - done]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[start].encode())]
            end = start
        return ids[::-1]

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word as 32-bit integers."""
        return (np.fromiter(self.segment(word), np.int32).tobytes() for word in words)

    def decode(self, ids) -> str:
        """The text that was encoded as ``ids``. Encoding puts one space in front; it is dropped here."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _read_model(model_path: str) -> bytes:
    return SentencePieceProcessor(model_file=model_path).serialized_model_proto()


@lru_cache(maxsize=1)
def _tools(model: bytes) -> tuple[PieceCodec, WordValues]:
    """The codec and the words encoded so far, kept from task to task in a Python worker."""
    codec = PieceCodec(SentencePieceProcessor(model_proto=model))
    return codec, WordValues(codec.encode_words)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode the text of every row of ``docs`` and decode it again: doc_id, piece_ids, n_pieces, and
    whether the decoded text is the original. Null counts as the empty text, which has no pieces.
    Only the driver opens the model file."""
    model = _read_model(model_path)
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece_ids", pa.list_(pa.int32())), ("n_pieces", pa.int64()), ("round_trip", pa.bool_())]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, known = _tools(model)
        for batch in batches:
            at = 0
            for chunk in chunks(map(str, batch.column("text"))):
                words = [SPACED_WORDS(" " + text) if text else [] for text in chunk]
                known.learn(words)
                ids = [np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32) for w in words]
                lengths = np.fromiter(map(len, ids), np.int64, len(ids))
                offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
                same = [codec.decode(i.tolist()) == text for i, text in zip(ids, chunk, strict=True)]
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32()))
                yield pa.record_batch(
                    [batch.column("doc_id").slice(at, len(chunk)), lists, pa.array(lengths), pa.array(same)], schema=schema
                )
                at += len(chunk)

    narrow = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return narrow.mapInArrow(encode, "doc_id long, piece_ids array<int>, n_pieces long, round_trip boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts of encoded documents (doc_id, piece_ids): doc_id, text. Null ids give an empty text."""
    model = _read_model(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, _ = _tools(model)
        for batch in batches:
            texts = [codec.decode(ids or ()) for ids in batch.column("piece_ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, "doc_id long, text string")
