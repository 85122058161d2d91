"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. A target above the size of its source is met with whole
copies of all its documents first; these are certain. The rest of the target is a sample without
replacement: each document has an inclusion probability, and documents are ranked by random odds
divided by inclusion odds. Taking the ranking from the top until the words of the target are
reached gives a sample of fixed size with (very nearly) the wanted probabilities.

The random numbers are hashes of the document ids, so the same input always gives the same mix. The
place where the ranking of a source is cut is found from sums over narrow ranges of the ranking, so
no task ever sorts a whole source; applying the mix compares each document with the cut of its
source and moves no text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from downfield.llm.staging import materialise, text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
# Ranges into which the ranking of each source is divided to find its cut.
RANGES = 4096
# A document of this many words is half way between the least and the most preferred length.
MIDDLE_WORDS = 500


def word_count(text: Column | str = "text") -> Column:
    """Words in a text: runs of anything but ASCII white space; 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def _source_key() -> Column:
    """The source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def _preference(size: Column) -> Column:
    """Preference for longer documents in thousandths, 0 to 999; whole numbers sum alike in any order."""
    return F.floor(size * 1000 / (size + MIDDLE_WORDS))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words of each source. Sources, sorted by code point with null last, have the given
    weights in turn; together they get ``share`` of all words. A target stops at ``most`` times its
    source's size, and what is left over is shared among the others by weight, until none is above. A source
    without words has a target of 0.

    Sources are few beside documents; this ranks one row per source."""
    totals = sizes.groupBy("source_key").agg(
        F.first("source").alias("source"),
        F.sum("size").alias("source_size"),
        F.try_divide(F.sum(F.col("size") * _preference(F.col("size"))), F.sum("size")).alias("mean_preference"),
    )
    turn = F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    caps = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    # Filled in the order in which rising levels reach the caps: a source is full if its share of what
    # those before it leave over reaches its own cap.
    by_level = W.orderBy(F.col("cap") / F.col("weight"), "source_key")
    everything = W.partitionBy()
    before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(W.currentRow, W.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * float(share)
    filled = caps.withColumn("full", (budget - before) / open_weight * F.col("weight") >= F.col("cap"))
    left = budget - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    level = left / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return filled.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(level * F.col("weight"))).select(
        "source_key", "source_size", "mean_preference", "target"
    )


def _rank(size: Column, seed: int) -> Column:
    """Random odds divided by inclusion odds, mapped to 0..1 without changing their order. The
    inclusion probability is the fraction of the target, raised for longer documents and lowered for
    shorter ones so that the expected words stay on target."""
    part = F.col("part")
    chance = part + F.least(part, 1 - part) * (_preference(size) - F.col("mean_preference")) / 1000
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ratio = draw / (1 - draw) * (1 - chance) / chance
    return ratio / (1 + ratio)


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 20,
) -> DataFrame:
    """One row per source: its size and target in words, how many whole copies it gives, and where
    its ranking is cut."""
    sizes = materialise(
        docs.select("doc_id", "source", _source_key().alias("source_key"), word_count().alias("size")), "sizes"
    )
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = materialise(
        source_targets(sizes, weights, share, most)
        .withColumn("copies", F.floor(ratio + 1e-12))
        .withColumn("part", F.greatest(ratio - F.col("copies"), F.lit(0.0))),
        "source-targets",
    )
    ranked = (
        sizes.join(sources, "source_key")
        .filter((F.col("part") > 0) & (F.col("size") > 0))
        .select("source_key", "size", _rank(F.col("size"), seed).alias("rank"))
        .withColumn("range", F.floor(F.col("rank") * RANGES))
    )
    wanted = sources.select("source_key", (F.col("part") * F.col("source_size")).alias("wanted"))
    in_order = W.partitionBy("source_key").orderBy("range")
    ranges = (
        ranked.groupBy("source_key", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .join(wanted, "source_key")
        .filter((F.col("before") <= F.col("wanted")) & (F.col("wanted") < F.col("before") + F.col("words")))
        .select("source_key", "range", "before", "wanted")
    )
    so_far = F.sum("size").over(W.partitionBy("source_key").orderBy("rank"))
    cuts = (
        ranked.join(materialise(ranges, "cut-ranges"), ["source_key", "range"])
        .withColumn("reached", F.col("before") + so_far)
        .groupBy("source_key")
        .agg(
            F.first("range").alias("cut_range"),
            # The document on the border is taken if the sum comes nearer to the target with it.
            F.max(F.when(F.col("reached") - F.col("size") / 2 <= F.col("wanted"), F.col("rank"))).alias("cut_rank"),
        )
    )
    return materialise(sources.join(cuts, "source_key", "left").withColumn("seed", F.lit(seed)), "mix-plan")


def count_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (doc_id, source, size and any others not named in the plan) with the size and target
    of their source, and in ``taken`` how often the mix takes each row. Rows without words are never
    taken; rows with the same doc_id and size are taken alike."""
    first = plan.first()
    rank = _rank(F.col("size"), first["seed"] if first else 0)
    # Without a cut the whole ranking is wanted, or nothing of it if no part of a copy is.
    sampled = F.coalesce(
        F.struct(F.floor(rank * RANGES), rank) <= F.struct("cut_range", F.coalesce("cut_rank", F.lit(-1.0))),
        F.lit(True),
    )
    sampled = F.when(F.col("cut_range").isNull(), F.lit(True)).otherwise(sampled) & (F.col("part") > 0)
    taken = F.when(F.col("size") > 0, F.col("copies") + sampled.cast("long")).otherwise(F.lit(0)).cast("long")
    return (
        rows.withColumn("source_key", _source_key())
        .join(plan, "source_key", "left")
        .select(*rows.columns, "source_size", "target", taken.alias("taken"))
    )


def mix(docs: DataFrame, **parameters) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, with the columns it had."""
    plan = plan_mix(docs, **parameters)
    whole_row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
    counted = count_copies(docs.select("doc_id", "source", word_count().alias("size"), whole_row), plan)
    copies = F.explode(F.array_repeat(F.lit(True), F.col("taken").cast("int"))).alias("copy")
    return counted.select("document", copies).select("document.*")
