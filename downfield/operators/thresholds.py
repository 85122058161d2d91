"""Which share of the distance a gain must reach to count as a success, judged by predicted points added."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calibrate_success_thresholds(
    plays: DataFrame, used: tuple[float, float, float, float] = (0.5, 0.7, 1.0, 1.0)
) -> DataFrame:
    """Per down, the threshold in use and the best one, with their agreement: the share of plays where
    gaining at least that part of the distance goes with a ppa above 0, and gaining less does not.
    Candidates are all ratios of gain to distance that occur on the down; of equally good ones the
    smallest is best.

    Plays are first counted per ratio. Only these counts are ordered within a down, and there are no more
    of them than pairs of a gain and a distance on a field of 100 yards. Both ratio and threshold are the
    double nearest to their exact value, so 7 of 10 yards meet 0.7.
    """
    usable = plays.filter(
        F.col("down").between(1, 4) & (F.col("distance") > 0) & F.col("yardsGained").isNotNull()
        & F.col("ppa").isNotNull() & ~F.isnan("ppa")
    )
    counts = usable.groupBy("down", (F.col("yardsGained") / F.col("distance")).alias("ratio")).agg(
        F.count_if(F.col("ppa") > 0).alias("good"), F.count_if(F.col("ppa") <= 0).alias("bad")
    )
    down = Window.partitionBy("down")
    below = down.orderBy("ratio").rowsBetween(Window.unboundedPreceding, -1)
    # At a ratio as threshold, plays below it agree if bad, all others if good.
    agreeing = (
        F.coalesce(F.sum("bad").over(below), F.lit(0))
        + F.sum("good").over(down) - F.coalesce(F.sum("good").over(below), F.lit(0))
    )
    in_use = F.element_at(F.array(*[F.lit(float(t)) for t in used]), F.col("down"))
    best = F.max(F.struct("agreeing", (-F.col("ratio")).alias("smaller")))
    per_down = counts.select("*", agreeing.alias("agreeing"), in_use.alias("used_threshold")).groupBy(
        "down", "used_threshold"
    ).agg(
        F.sum(F.col("good") + F.col("bad")).alias("plays"),
        F.sum(F.when(F.col("ratio") >= F.col("used_threshold"), F.col("good")).otherwise(F.col("bad"))).alias("used"),
        best.alias("best"),
    )
    return per_down.select(
        "down", "plays", "used_threshold", (F.col("used") / F.col("plays")).alias("used_agreement"),
        (F.lit(0.0) - F.col("best.smaller")).alias("best_threshold"),
        (F.col("best.agreeing") / F.col("plays")).alias("best_agreement"),
    )
