"""The offense's chance of winning, from the situation before each snap, fitted and scored with Spark MLlib.

A logistic regression on the lead, the lead measured against the time left, field position, down, distance,
timeouts and home side. Games are split as a whole, so no game has plays on both sides of the split.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.operators.ppa_model import is_held_out

PERIOD_MINUTES = 15
PERIODS = 4


def decided_plays(plays: DataFrame) -> DataFrame:
    """Plays with both teams, scores and a clock, and whether the offense went on to win: a team's final
    score is the greatest that these plays show for it. Plays of teams that end level are left out."""
    usable = plays.filter(
        F.col("offense").isNotNull() & F.col("defense").isNotNull() & F.col("offenseScore").isNotNull()
        & F.col("defenseScore").isNotNull() & F.col("period").isNotNull()
        & F.col("clock.minutes").isNotNull() & F.col("clock.seconds").isNotNull()
    )
    shown = F.array(
        F.struct(F.col("offense").alias("team"), F.col("offenseScore").alias("score")),
        F.struct(F.col("defense").alias("team"), F.col("defenseScore").alias("score")),
    )
    finals = usable.select("gameId", F.inline(shown)).groupBy("gameId", "team").agg(F.max("score").alias("final"))
    own = finals.select("gameId", F.col("team").alias("offense"), F.col("final").alias("_own"))
    other = finals.select("gameId", F.col("team").alias("defense"), F.col("final").alias("_other"))
    return (
        usable.join(own, on=["gameId", "offense"]).join(other, on=["gameId", "defense"])
        .filter(F.col("_own") != F.col("_other"))
        .withColumn("won", F.col("_own") > F.col("_other"))
        .drop("_own", "_other")
    )


def situation() -> dict[str, Column]:
    """The features by name, never null: a missing value counts as the usual one."""
    lead = (F.col("offenseScore") - F.col("defenseScore")).cast("double")
    clock = F.col("clock.minutes") + F.col("clock.seconds") / 60
    left = F.greatest(F.lit(0), PERIODS - F.col("period")) * PERIOD_MINUTES + F.greatest(F.lit(0.0), clock)

    def known(name: str, usual: int) -> Column:
        return F.coalesce(F.col(name), F.lit(usual)).cast("double")

    return {
        "lead": lead,
        "lead_for_time_left": lead / F.sqrt(left + 1),
        "yards_to_goal": known("yardsToGoal", 50),
        "down": known("down", 1),
        "distance": known("distance", 10),
        "more_timeouts": known("offenseTimeouts", 3) - known("defenseTimeouts", 3),
        "at_home": F.coalesce(F.col("home") == F.col("offense"), F.lit(False)).cast("double"),
    }


def win_probability_model(plays: DataFrame, modulus: int = 5, reg_param: float = 0.01) -> DataFrame:
    """Train on games whose id is not divisible by ``modulus`` and score every play of the others: gameId,
    id, won, win_probability. If the training games know one outcome only, or there are none, the
    probability is an even one."""
    features = situation()
    rows = decided_plays(plays).select("gameId", "id", "won", *[c.alias(f"_{n}") for n, c in features.items()])
    test = rows.filter(is_held_out(modulus))
    assembler = VectorAssembler(inputCols=[f"_{n}" for n in features], outputCol="_features")
    train = assembler.transform(rows.filter(~is_held_out(modulus))).select(
        F.col("won").cast("double").alias("_label"), "_features"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if train.select("_label").distinct().count() < 2:
            chance = F.lit(0.5)
        else:
            model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg_param).fit(train)
            # Scoring by the model's formula keeps it a plain column expression.
            weighted = [F.col(f"_{n}") * float(w) for n, w in zip(features, model.coefficients)]
            chance = 1 / (1 + F.exp(-sum(weighted, F.lit(float(model.intercept)))))
    finally:
        train.unpersist()
    return test.select("gameId", "id", "won", chance.alias("win_probability"))
