"""A predicted-points-added model from the game situation, trained and scored with Spark MLlib.

Features are the play type (one-hot), the down (indicators), the distance, the yards to goal and
the period. The model is a linear regression fitted with MLlib's distributed normal-equation solver,
one pass over the training plays whatever their number; scoring is a per-row projection. Plays
are split by game so that a game's plays never sit on both sides of the split.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["down", "distance", "yardsToGoal", "period", "playType"]


def model_plays(plays: DataFrame) -> DataFrame:
    """Clean plays usable for the model: down 1-4 and every feature and the label present."""
    return plays.filter(
        F.col("down").between(1, 4)
        & F.col("distance").isNotNull()
        & F.col("yardsToGoal").isNotNull()
        & F.col("period").isNotNull()
        & F.col("playType").isNotNull()
        & F.col("ppa").isNotNull()
    )


def is_held_out(modulus: int = 5) -> Column:
    """Held-out plays: those of games whose id is divisible by ``modulus``."""
    return (F.col("gameId") % modulus) == 0


# Down indicators; down 1 is the base level (model plays have down 1-4).
DOWN_LEVELS = (2, 3, 4)


def ppa_pipeline(reg_param: float = 1e-6) -> Pipeline:
    """Indexing and one-hot encoding of play type (its levels come from the training plays),
    assembly with the down indicators and the numeric features, linear regression."""
    play_type = StringIndexer(inputCol="playType", outputCol="_play_type_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["_play_type_idx"], outputCols=["_play_type_vec"], handleInvalid="keep")
    downs = [f"_down_{d}" for d in DOWN_LEVELS]
    assemble = VectorAssembler(
        inputCols=["_play_type_vec", *downs, "distance", "yardsToGoal", "period"], outputCol="_features"
    )
    reg = LinearRegression(
        featuresCol="_features", labelCol="ppa", predictionCol="predicted", solver="normal", regParam=reg_param
    )
    return Pipeline(stages=[play_type, onehot, assemble, reg])


def _prepared(df: DataFrame) -> DataFrame:
    return df.withColumns({f"_down_{d}": (F.col("down") == d).cast("double") for d in DOWN_LEVELS})


def fit_ppa_model(train: DataFrame) -> PipelineModel:
    return ppa_pipeline().fit(_prepared(train))


def expected_points_model(plays: DataFrame, modulus: int = 5) -> DataFrame:
    """Train on plays of games not held out, predict the held-out plays: gameId, id, ppa and the
    predicted value, which is 0 if there is no play to train on."""
    usable = model_plays(plays).select("gameId", "id", "ppa", *[c for c in FEATURES])
    # Fitting makes several passes (two indexers, the solver); keep the training columns cached
    # for them rather than re-running the de-duplication each time.
    train = usable.filter(~is_held_out(modulus)).persist(StorageLevel.MEMORY_AND_DISK)
    test = usable.filter(is_held_out(modulus))
    try:
        if train.isEmpty():
            return test.select("gameId", "id", "ppa", F.lit(0.0).alias("predicted"))
        model = fit_ppa_model(train)
    finally:
        train.unpersist()
    return model.transform(_prepared(test)).select("gameId", "id", "ppa", F.col("predicted").cast("double"))


def down_mean_baseline(plays: DataFrame, modulus: int = 5) -> DataFrame:
    """The baseline the model must beat: each held-out play predicted by the training mean ppa
    of its down."""
    usable = model_plays(plays)
    means = usable.filter(~is_held_out(modulus)).groupBy("down").agg(F.avg("ppa").alias("predicted"))
    return usable.filter(is_held_out(modulus)).join(means, on="down", how="left").select(
        "gameId", "id", "ppa", "predicted"
    )


def mean_absolute_error(scored: DataFrame) -> DataFrame:
    """One row: mean absolute error of ``predicted`` against ``ppa``, and the row count."""
    return scored.agg(
        F.avg(F.abs(F.col("predicted") - F.col("ppa"))).alias("mae"), F.count(F.lit(1)).alias("rows")
    )
