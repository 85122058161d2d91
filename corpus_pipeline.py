"""From raw documents to training sequences: a pipeline of five stages.

Toxic documents go, then all but one of equal texts, then all but one of near-duplicates. What is left
is mixed from its sources at the wanted weights and encoded as piece ids. Every stage works on all
rows that the one before it kept and is written to the session's shared folder, so a later stage
starts from files. ``run`` applies the stages to ``{tables_dir}/documents.parquet``.

Run it with: spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from downfield.llm import exact_dedup, mixing, near_duplicates, piece_codec, toxicity
from downfield.llm.staging import materialise
from downfield.sources.tables import new_work_dir, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a toxicity of 0.7 or more, as learnt from the table ``labels``."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"), threshold=0.7)


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of those whose texts differ in white space at most."""
    return exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class linked by a Jaccard similarity of at least 0.8."""
    return near_duplicates.drop_near_duplicates(docs, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or sample documents so that sources have weights 3, 1 and 2 in turn."""
    return mixing.mix(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document in the mix, by the byte-pair model in the folder TOKENIZER_DIR."""
    return piece_codec.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near-duplicate join", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded training mix of all documents: doc_id, piece_ids, n_pieces, round_trip."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
