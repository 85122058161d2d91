"""Token counts against the library itself, and exact round trips of the piece codec."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from downfield.llm.piece_codec import PieceCodec, decode_documents, encode_documents
from downfield.llm.token_counts import PairMerger, count_tokens


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts():
    draw = random.Random(4)
    texts = ["", " ", "a  b\t\nc ", "hahahaha inginging", "a▁b ▁▁ c", "日本語 😀😀 ①\r\n", "x" * 3000, "ab" * 2000, "<s> hi </s>", "a" * 99]
    return texts + ["".join(draw.choice("aaabein gth▁\né") for _ in range(80)) for _ in range(400)]


def test_counts_are_those_of_the_library(spark, make_docs, odd_rows, model_path):
    texts = _texts()
    model = SentencePieceProcessor(model_file=model_path)
    docs = make_docs([*enumerate(texts), *((1000 + n, r[1]) for n, r in enumerate(odd_rows))])
    expected = {r["doc_id"]: len(model.encode(r["text"] or "")) for r in docs.collect()}
    got = count_tokens(docs, model_path, limit=100).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in got)


def test_round_trip(make_docs, odd_rows, model_path):
    docs = make_docs([*enumerate(_texts()), *((1000 + n, r[1]) for n, r in enumerate(odd_rows))])
    encoded = encode_documents(docs, model_path)
    assert encoded.filter("not round_trip").count() == 0
    decoded = {r["doc_id"]: r["text"] for r in decode_documents(encoded, model_path).collect()}
    assert decoded == {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_segmentation_is_the_best_one(model_path):
    codec = PieceCodec(SentencePieceProcessor(model_file=model_path))
    score = {piece: node for piece, node in _pieces(codec.tree)}

    def best(text):
        totals = [0.0] + [-1e9] * len(text)
        for end in range(1, len(text) + 1):
            totals[end] = max(totals[s] + score.get(text[s:end], -1e9) for s in range(max(0, end - codec.longest), end))
        return totals[-1]

    for text in [" theinging", " aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", " internationalisationinternationalisation" * 3]:
        pieces = [codec.bytes_of[i].decode() for i in codec.segment(text)]
        assert "".join(pieces) == text
        assert abs(sum(score[p] for p in pieces) - best(text)) < 1e-6


def _pieces(node, prefix=""):
    for char, below in node.items():
        if isinstance(char, str):
            if below[1] >= 0:
                yield prefix + char, below[0]
            yield from _pieces(below, prefix + char)


def test_models_with_pieces_across_words_are_refused():
    class Model:
        def get_piece_size(self):
            return 1

        def id_to_piece(self, i):
            return "a▁b"

        def get_score(self, i):
            return 0.0

        is_control = is_unknown = is_byte = is_unused = lambda self, i: False

    with pytest.raises(ValueError):
        PairMerger(Model())
