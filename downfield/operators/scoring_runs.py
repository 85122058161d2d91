"""Each game's longest run of unanswered points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def scoring_runs(plays: DataFrame, results: DataFrame) -> DataFrame:
    """Per game in the clean ``plays`` in which someone scored, the longest stretch in which one team scored and the
    other didn't, the earliest on ties: gameId, season, week, team, opponent, points, scores,
    team_score_before, opponent_score. ``results`` are those of ``games.game_results``.

    A team's score at a play is the greatest shown so far. If both scores rise at one play, it isn't known who
    answered whom: runs end there, and these points belong to none. Plays without a place in the game, or between
    other teams than the game's own, are left out."""
    games = results.filter("home != away").select("gameId", "season", "week", "home", "away")
    usual = plays.filter("driveNumber IS NOT NULL AND playNumber IS NOT NULL").select(
        "gameId", "id", "driveNumber", "playNumber", "offense", "defense", "offenseScore", "defenseScore"
    )
    at_home = (F.col("offense") == F.col("home")) & (F.col("defense") == F.col("away"))
    at_away = (F.col("offense") == F.col("away")) & (F.col("defense") == F.col("home"))
    order = W.partitionBy("gameId").orderBy("driveNumber", "playNumber", "id")

    def so_far(with_ball: Column, without: Column) -> Column:
        return F.coalesce(F.max(F.when(at_home, with_ball).otherwise(without)).over(order.rowsBetween(W.unboundedPreceding, 0)), F.lit(0))

    scores = usual.join(games, "gameId").filter(at_home | at_away).select(
        "*",
        so_far(F.col("offenseScore"), F.col("defenseScore")).alias("home_score"),
        so_far(F.col("defenseScore"), F.col("offenseScore")).alias("away_score"),
    )
    rises = [(F.col(c) - F.lag(c, 1, 0).over(order)).alias(c.replace("score", "points")) for c in ("home_score", "away_score")]
    scored = scores.select("*", *rises).filter("home_points > 0 OR away_points > 0")
    scorer = F.when((F.col("home_points") > 0) & (F.col("away_points") > 0), "both").when(F.col("home_points") > 0, "home").otherwise("away")
    # A new run begins wherever the scorer changes.
    changed = F.coalesce(F.col("scorer") != F.lag("scorer").over(order), F.lit(True)).cast("int")
    runs = scored.withColumn("scorer", scorer).withColumn("changed", changed).withColumn("run", F.sum("changed").over(order))
    home = F.col("scorer") == "home"
    points = F.when(home, F.col("home_points")).otherwise(F.col("away_points"))
    own, other = (F.when(home, F.col(a)).otherwise(F.col(b)) for a, b in (("home_score", "away_score"), ("away_score", "home_score")))
    summed = runs.filter("scorer != 'both'").groupBy("gameId", "run").agg(
        F.first("season").alias("season"),
        F.first("week").alias("week"),
        F.first(F.when(home, F.col("home")).otherwise(F.col("away"))).alias("team"),
        F.first(F.when(home, F.col("away")).otherwise(F.col("home"))).alias("opponent"),
        F.sum(points).cast("int").alias("points"),
        F.count("*").cast("int").alias("scores"),
        F.min(own - points).cast("int").alias("team_score_before"),
        F.max(other).cast("int").alias("opponent_score"),
    )
    columns = ["season", "week", "team", "opponent", "points", "scores", "team_score_before", "opponent_score"]
    longest = F.max_by(F.struct(*columns), F.struct("points", -F.col("run"))).alias("longest")
    return summed.groupBy("gameId").agg(longest).select("gameId", "longest.*")
