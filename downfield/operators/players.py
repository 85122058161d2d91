"""Player totals read from the play descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Descriptions of a play, matched from the start of the text; the first that fits decides. The groups are
# the names of the player who carried or passed the ball and of the one who caught it.
RUN_FORMS = (r"(?s)^(.+?) run for ", r"(?s)^(.+?) [0-9]+ Yd Run")
COMPLETE_FORM = r"(?s)^(.+?) pass complete to (.+?) for "
TOUCHDOWN_PASS_FORM = r"(?s)^(.+?) [0-9]+ Yd pass from (.+?) \("
FAILED_FORM = r"(?s)^(.+?) pass (?:incomplete|intercepted)"

COUNTS = ("carries", "rush_yards", "passes", "completions", "pass_yards", "receptions", "receiving_yards")


def _name(form: str, group: int) -> Column:
    """A name in a description of the given form; null for any other text."""
    return F.nullif(F.regexp_extract("text", form, group), F.lit(""))


def _part(player: Column, **counts: Column | int) -> Column:
    """What one play adds to one player's totals."""
    values = [F.lit(counts.get(c, 0)) if isinstance(counts.get(c, 0), int) else counts[c] for c in COUNTS]
    return F.struct(player.alias("player"), *[v.cast("long").alias(c) for c, v in zip(COUNTS, values)])


def player_season_stats(plays: DataFrame) -> DataFrame:
    """Rushing, passing and receiving totals per season, team (the offense, null included) and player.
    A play counts for the players its text names; one with a text of another form counts nowhere."""
    text = F.regexp_replace(F.trim("playText"), " +", " ")
    gain = F.coalesce(F.col("yardsGained"), F.lit(0))
    described = plays.filter(F.col("playText").isNotNull()).select(
        "season", F.col("offense").alias("team"), gain.alias("gain"), text.alias("text")
    )
    named = described.select(
        "season", "team", "gain",
        F.coalesce(*[_name(form, 1) for form in RUN_FORMS]).alias("runner"),
        _name(COMPLETE_FORM, 1).alias("passer"), _name(COMPLETE_FORM, 2).alias("catcher"),
        _name(TOUCHDOWN_PASS_FORM, 2).alias("td_passer"), _name(TOUCHDOWN_PASS_FORM, 1).alias("td_catcher"),
        _name(FAILED_FORM, 1).alias("failed_passer"),
    )
    gained = F.col("gain")

    def completed(passer: str, catcher: str) -> Column:
        return F.array(
            _part(F.col(passer), passes=1, completions=1, pass_yards=gained),
            _part(F.col(catcher), receptions=1, receiving_yards=gained),
        )

    parts = (
        F.when(F.col("runner").isNotNull(), F.array(_part(F.col("runner"), carries=1, rush_yards=gained)))
        .when(F.col("passer").isNotNull(), completed("passer", "catcher"))
        .when(F.col("td_passer").isNotNull(), completed("td_passer", "td_catcher"))
        .when(F.col("failed_passer").isNotNull(), F.array(_part(F.col("failed_passer"), passes=1)))
    )
    rows = named.select("season", "team", F.inline(parts))
    return rows.groupBy("season", "team", "player").agg(*[F.sum(c).alias(c) for c in COUNTS])
