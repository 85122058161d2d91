"""Game results from the plays, and how strong teams are by whom they beat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.sources.tables import checkpoint_root

# Share of a team's strength that comes from the teams it beat; the rest is the same for all.
FROM_WINS = 0.85
# Strengths closer than this share a rank.
SAME_STRENGTH = 1e-5


def game_results(plays: DataFrame) -> DataFrame:
    """One row per game in the clean ``plays``: gameId, season, week, home, away, home_score, away_score,
    winner, periods.

    Season, week and teams are those that most of the game's plays name, the lowest on ties. A score is the
    greatest that a play shows for the team, so points that no play shows don't count. There is no winner if
    the scores are equal or one is unknown."""
    shown = plays.select(
        "gameId",
        F.inline(
            F.array(
                F.struct(F.col("offense").alias("team"), F.col("offenseScore").alias("score")),
                F.struct(F.col("defense").alias("team"), F.col("defenseScore").alias("score")),
            )
        ),
    )
    scores = shown.filter("team IS NOT NULL AND score IS NOT NULL").groupBy("gameId", "team").agg(F.max("score").alias("score"))
    common = [F.mode(name, True).alias(name) for name in ("season", "week", "home", "away")]
    games = plays.groupBy("gameId").agg(*common, F.max("period").alias("periods"))

    def score(side: str) -> DataFrame:
        return scores.select("gameId", F.col("team").alias(side), F.col("score").alias(f"{side}_score"))

    scored = games.join(score("home"), ["gameId", "home"], "left").join(score("away"), ["gameId", "away"], "left")
    winner = F.when(F.col("home_score") > F.col("away_score"), F.col("home")).when(F.col("home_score") < F.col("away_score"), F.col("away"))
    return scored.select("gameId", "season", "week", "home", "away", "home_score", "away_score", winner.alias("winner"), "periods")


def team_strength(results: DataFrame, precision: float = 1e-8, steps: int = 4) -> DataFrame:
    """Rank each season's teams by whom they beat: season, team, wins, losses, strength, rank.

    A team passes 85% of its strength to the teams that beat it, in equal parts for each loss; teams without
    a loss pass theirs to all teams of the season. Every team also gets the same small amount. A season's
    strengths average 1.

    What undefeated teams pass on is the same for everyone, so it only scales a season: strengths are first
    worked out without it, as the sum of what arrives over one game, two games and so on, and then brought to
    an average of 1. Each round is a join of the games with what their losers got in the round before; the
    games are never brought together, and ``steps`` rounds are worked out for each table that is
    checkpointed. Rounds end when all that could still arrive in a season is below ``precision``."""
    checkpoint_root(results.sparkSession)
    decided = results.filter("winner IS NOT NULL").select(
        "season", F.col("winner"), F.when(F.col("winner") == F.col("home"), F.col("away")).otherwise(F.col("home")).alias("loser")
    )
    sides = F.inline(F.array(
        F.struct(F.col("winner").alias("team"), F.lit(1).alias("won")), F.struct(F.col("loser").alias("team"), F.lit(0).alias("won"))
    ))
    records = decided.select("season", sides).groupBy("season", "team").agg(
        F.sum("won").alias("wins"), F.sum(1 - F.col("won")).alias("losses")
    ).checkpoint()
    # Where a team's strength goes: to those that beat it, and as a total that it keeps.
    passed = decided.groupBy("season", "loser", "winner").agg(F.count("*").alias("times")).join(
        records.select("season", F.col("team").alias("loser"), "losses"), ["season", "loser"]
    ).select("season", F.col("loser").alias("team"), F.col("winner").alias("to"), (F.lit(FROM_WINS) * F.col("times") / F.col("losses")).alias("part"))
    kept = records.select("season", "team", F.col("team").alias("to"), F.lit(None).cast("double").alias("part"))
    ways = passed.unionByName(kept).checkpoint()
    # Every round would broadcast the games again, through the driver, so they are merged with the teams instead.
    ways = ways.hint("merge")
    state = records.select("season", "team", F.lit(1.0).alias("arrived"), F.lit(1.0).alias("total"))
    while True:
        for _ in range(steps):
            arrived = F.coalesce(F.sum(F.col("part") * F.col("arrived")), F.lit(0.0))
            state = state.join(ways, ["season", "team"]).groupBy("season", F.col("to").alias("team")).agg(
                arrived.alias("arrived"), (F.sum(F.when(F.col("part").isNull(), F.col("total"))) + arrived).alias("total")
            )
        state = state.checkpoint()
        most = state.groupBy("season").agg(F.sum("arrived").alias("arrived")).agg(F.max("arrived")).first()[0]
        if (most or 0.0) * FROM_WINS / (1 - FROM_WINS) < precision:
            break
    means = state.groupBy("season").agg(F.avg("total").alias("mean"))
    strengths = records.join(state, ["season", "team"]).join(means, "season").withColumn("strength", F.col("total") / F.col("mean"))
    # A season has a few hundred teams, however many games or plays there are.
    stronger = F.expr(
        f"count(*) OVER (PARTITION BY season ORDER BY -strength RANGE BETWEEN UNBOUNDED PRECEDING AND {SAME_STRENGTH}D PRECEDING)"
    )
    return strengths.select("season", "team", "wins", "losses", "strength", (stronger + 1).cast("int").alias("rank"))
