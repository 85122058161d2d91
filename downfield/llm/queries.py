"""Named queries over a folder of text tables, each applying one operator to a whole table.

Every function takes ``(spark, tables_dir)``, reads ``{tables_dir}/{name}.parquet`` and returns one
row per document (or per result of a search).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm import (
    exact_dedup,
    fill_middle,
    importance_resampling,
    language_model,
    mixing,
    near_duplicates,
    packed_minhash,
    piece_codec,
    quality_classifier,
    sharding,
    token_counts,
    toxicity,
    vector_search,
)
from downfield.sources.tables import new_work_dir, read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def _piece_model(path: str | None) -> str:
    """The SentencePiece model file; by default the byte-pair model in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model learnt from nine tenths of them, beside that of
    word frequencies alone."""
    return language_model.score_texts(_documents(spark, tables_dir))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources at weights 3, 1, 2 in turn, half
    as large again as the documents and with no source above twice its size."""
    docs = _documents(spark, tables_dir)
    plan = mixing.plan_mix(docs, weights=(3, 1, 2), share=1.5, most=2.0)
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    return mixing.count_copies(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("taken") * F.col("size")).alias("taken"),
    )


def deduplicate_exactly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each text, after adding all documents to a new digest index."""
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index"))
    return index.add(_documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return sharding.assign_shards(_documents(spark, tables_dir), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and how many different texts are linked to it by
    a Jaccard similarity of at least 0.8 between their five-word shingles."""
    return near_duplicates.find_near_duplicates(_documents(spark, tables_dir), threshold=0.8).drop("text_key")


def encode_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives its text again."""
    return piece_codec.encode_documents(_documents(spark, tables_dir), _piece_model(model_path))


def count_document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4,096 tokens."""
    return token_counts.count_tokens(_documents(spark, tables_dir), _piece_model(model_path), limit=4096)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality of every document, learnt from the labelled ones."""
    return quality_classifier.classify_quality(
        _documents(spark, tables_dir), read_table(spark, tables_dir, "labels"), threshold=0.5
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of being toxic of every document, learnt from the labelled ones."""
    return toxicity.classify_toxicity(
        _documents(spark, tables_dir), read_table(spark, tables_dir, "labels"), threshold=0.7
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by inner product of the vectors
    in sixty-fourths."""
    vectors = read_table(spark, tables_dir, "embeddings")
    whole = vectors.select("vec_id", vector_search.whole_numbers("embedding", 64).alias("vector"))
    return vector_search.top_matches(whole, F.col("vec_id") % 20 == 0, k=20)


def prepare_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill in a middle: where it was cut, and digests of the
    result and of the text rebuilt from it."""
    return fill_middle.rearrange(_documents(spark, tables_dir)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(), 256).alias("restored_sha256"),
    )


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the words of every document are like those of the benchmark texts, and the tenth of all
    documents of 20 words or more that is drawn by it."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return importance_resampling.rank_by_target(_documents(spark, tables_dir), benchmark)


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest doc_id that every document hangs together with by a Jaccard similarity of at least 0.8
    between two-word shingles."""
    return packed_minhash.find_near_copies(_documents(spark, tables_dir), percent=80)
