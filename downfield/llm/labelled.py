"""Samples of labelled documents for fitting text classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from downfield.llm.staging import materialise

# Characters of text that a sample holds for each label.
SAMPLE_CHARS = 4_000_000


def held_out(doc_id: Column | str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether a document's label is kept back for measuring: its hash falls into ``fold``. A null id
    counts as the empty text."""
    key = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id, F.lit(""))
    return F.crc32(key.cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_chars: int = SAMPLE_CHARS) -> pd.DataFrame:
    """Up to ``per_class`` documents of each label, 0 and 1, from those not held out, with at most
    ``most_chars`` characters together for each label: text, label.

    These two bound what the driver receives; only a label whose first document alone is longer exceeds
    them. Documents are taken in the order of a hash of their id, so the same input gives the same sample,
    and those that would take more than a hundredth of the space come after the others. Null texts, and labels
    other than 0 and 1, take no part."""
    order = F.xxhash64("doc_id")
    usable = labels.filter(F.col(label).isin(0, 1) & ~held_out() & F.col("doc_id").isNotNull())
    ids = [
        usable.filter(F.col(label) == value).select("doc_id", F.col(label).cast("int").alias("label")).orderBy(order).limit(per_class)
        for value in (0, 1)
    ]
    chosen = materialise(ids[0].unionByName(ids[1]), "labelled-ids").dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL")
    found = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).withColumn("chars", F.char_length("text"))
    in_turn = W.partitionBy("label").orderBy(F.col("chars") > most_chars / 100, order)
    fitting = found.withColumn("so_far", F.sum("chars").over(in_turn)).withColumn("turn", F.row_number().over(in_turn))
    sample = fitting.filter((F.col("so_far") <= most_chars) | (F.col("turn") == 1)).select("doc_id", "text", "label").toPandas()
    return sample.sort_values("doc_id", ignore_index=True)[["text", "label"]]
