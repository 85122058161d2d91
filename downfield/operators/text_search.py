"""Ranked full-text search in the play descriptions, answered from a stored index.

The index is three Parquet tables under one folder:

- ``entries``: one row for each word of each play, with how often the play has it and how long the play's
  text is. Words are dealt over buckets, each a folder, and sorted inside, so a search reads the buckets of
  its own words only, and skips most of their row groups.
- ``words``: in how many plays each word is, in the same buckets.
- ``texts``: the descriptions, in buckets of play keys, from which only the plays found are read.

Scores are BM25: a word counts for more the fewer plays have it and the more often a play repeats it, set
against the length of the play's text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from downfield.schema import KEY_COLUMNS

# Letters and digits of any script.
WORD = r"[\p{L}\p{Nd}]+"
# How much repeating a word counts, and how much a text's length.
REPEATS, LENGTH = 1.2, 0.75
BUCKETS = 64


def words_of(text: Column | str) -> Column:
    """The words of a text in order, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)


def _bucket(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int").alias("bucket")


def write_text_index(plays: DataFrame, path: str) -> None:
    """Index the descriptions of the clean ``plays`` (gameId, id, playText) under ``path``, replacing what an
    earlier index had there. Plays without a description are left out."""
    texts = plays.filter("playText IS NOT NULL").select(*KEY_COLUMNS, "playText", _bucket(*KEY_COLUMNS))
    _write(texts, f"{path}/texts", *KEY_COLUMNS)
    words = plays.sparkSession.read.parquet(f"{path}/texts").select(*KEY_COLUMNS, words_of("playText").alias("words"))
    # A text's words are counted in its own row, so nothing is shuffled for it.
    each = F.explode(F.array_distinct("words")).alias("word")
    count = F.size(F.filter("words", lambda w: w == F.col("word"))).alias("times")
    entries = words.select(*KEY_COLUMNS, "words", F.size("words").alias("length"), each).select(
        "word", *KEY_COLUMNS, count, "length", _bucket("word")
    )
    _write(entries, f"{path}/entries", "word")
    stored = plays.sparkSession.read.parquet(f"{path}/entries")
    _write(stored.groupBy("bucket", "word").agg(F.count("*").alias("plays")), f"{path}/words", "word")
    words.agg(F.count("*").alias("plays"), F.avg(F.size("words")).alias("length")).write.mode("overwrite").parquet(f"{path}/totals")


def _write(rows: DataFrame, path: str, *order: str) -> None:
    """Spark splits a bucket with a very common word over several tasks and files."""
    rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", *order).write.mode("overwrite").partitionBy("bucket").parquet(path)


def search_plays(spark: SparkSession, path: str, searches: Sequence[str], most: int = 10) -> DataFrame:
    """For each of ``searches`` the ``most`` best plays of the index under ``path`` that have any of its words:
    search, rank, gameId, id, playText, score.

    A word repeated in a search counts once, and a search without words finds nothing. Ties go to the smaller
    gameId, then the smaller id."""
    asked = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words_of("search"))).alias("word")).select("search", "word", _bucket("word"))
    # The searches are the caller's own list; their buckets choose the folders to read.
    wanted = asked.collect()
    own_words = F.col("bucket").isin(sorted({r["bucket"] for r in wanted})) & F.col("word").isin(sorted({r["word"] for r in wanted}))
    entries = spark.read.parquet(f"{path}/entries").filter(own_words)
    words = spark.read.parquet(f"{path}/words").filter(own_words).select("word", "plays")
    total = spark.read.parquet(f"{path}/totals").first()
    rarity = F.log(1 + (total["plays"] - F.col("plays") + 0.5) / (F.col("plays") + 0.5))
    against = REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.lit(total["length"]))
    part = rarity * (REPEATS + 1) * F.col("times") / (F.col("times") + against)
    weighed = F.broadcast(asked.select("search", "word").join(words, "word"))
    scores = entries.join(weighed, "word").groupBy("search", *KEY_COLUMNS).agg(F.round(F.sum(part), 6).alias("score"))
    rank = F.row_number().over(W.partitionBy("search").orderBy(F.desc("score"), *KEY_COLUMNS))
    best = scores.withColumn("rank", rank).filter(F.col("rank") <= most).withColumn("bucket", _bucket(*KEY_COLUMNS))
    # At most a few rows for each search, so the join finds them in the buckets that hold them.
    texts = spark.read.parquet(f"{path}/texts")
    return texts.join(F.broadcast(best), ["bucket", *KEY_COLUMNS]).select("search", "rank", *KEY_COLUMNS, "playText", "score")
