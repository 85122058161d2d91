"""Intermediate tables, and joins that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.sources.tables import new_work_dir

# A key that holds more than this share of the rows is joined apart from the others. There can be
# no more such keys than the inverse of the share, which bounds the table that is broadcast.
HOT_SHARE = 1 / 1000


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so losing an executor costs
    the tasks that ran there and nothing before this point. Spark also knows the size of the files,
    and broadcasts them in joins only when they are small.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hot_keys(counts: DataFrame, key: str, rows: str, total: int) -> DataFrame:
    """The keys of ``counts`` (one row per key) that hold more than ``HOT_SHARE`` of all rows."""
    return materialise(counts.filter(F.col(rows) > total * HOT_SHARE).select(key), "hot-keys")


def join_on_skewed_key(rows: DataFrame, lookup: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Left join of ``rows`` with ``lookup`` (one row per ``key``, no nulls in it).

    Rows of the ``hot`` keys meet a broadcast copy of their few lookup rows, so they stay where they
    are; all others are shuffled and merged by key."""
    few = F.broadcast(hot)
    of_hot = rows.join(few, key, "left_semi").join(F.broadcast(lookup.join(few, key, "left_semi")), key, "left")
    return of_hot.unionByName(rows.join(few, key, "left_anti").join(lookup, key, "left"))


def text_or_empty(text: Column | str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def keep_rows(docs: DataFrame, decisions: DataFrame, text_key: Column) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (doc_id, text_key, kept; one row each) keeps, with all their
    columns. ``text_key`` gives the key of a document's text. Of rows that repeat both doc_id and text,
    one is kept."""
    keys = ["id_key", "text_key"]
    id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key")
    decided = decisions.groupBy(id_key, "text_key").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    some = materialise(decided.filter(~F.col("kept") | (F.col("rows") > 1)), "decisions")
    whole_row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
    keyed = docs.select(id_key, text_key.alias("text_key"), whole_row)
    # The decisions grow with the documents, so they are never broadcast, however few they are.
    kept = keyed.join(some.select(keys).hint("merge"), keys, "left_anti")
    repeated = some.filter("kept")
    if not repeated.isEmpty():
        one_each = keyed.join(repeated.select(keys), keys, "left_semi").groupBy(keys).agg(F.first("document").alias("document"))
        kept = kept.unionByName(one_each)
    return kept.select("document.*")
