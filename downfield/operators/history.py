"""The plays table through time: every version of a play, with the period in which it stood.

The plays table shows what is known now. When a slice lands again with revised values, what a report
showed before can't be found there. The history keeps each version with the moment from which it was the
play's row (``valid_from``) and the one from which it no longer was (``valid_to``, null while it still
stands), so the table can be read as of any moment, and other rows can be joined with the plays as they
were known at their own moments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from downfield.operators.plays import copy_ranking, has_keys, normalize_plays
from downfield.schema import KEY_COLUMNS, PLAYS_COLUMNS

HISTORY_COLUMNS = [*PLAYS_COLUMNS, "valid_from", "valid_to"]


def play_history(feed: DataFrame) -> DataFrame:
    """All versions of all plays in ``feed``: the plays columns, valid_from, valid_to.

    Of the copies that landed together the best one counts (see ``copy_ranking``). A landing that changes no
    column of the plays table starts no new period, nor does one whose only change is an unreadable
    wallclock. All steps use one shuffle on the play's key and one sort."""
    # Worst copy first, so the last one of each landing is its best.
    copies = W.partitionBy(*KEY_COLUMNS).orderBy(*[F.col(name).asc_nulls_first() for name in copy_ranking()])
    landings = W.partitionBy(*KEY_COLUMNS).orderBy(F.col("landed_at").asc_nulls_first())
    next_landing = F.lead("landed_at").over(copies)
    best = (
        feed.filter(has_keys()).withColumn("next_landing", next_landing)
        .filter(F.col("next_landing").isNull() | (F.col("next_landing") != F.col("landed_at")))
    )
    rows = normalize_plays(best, keep=["landed_at"])
    version = F.struct(*PLAYS_COLUMNS)
    changed = ~version.eqNullSafe(F.lag(version).over(landings))
    return (
        rows.withColumn("changed", changed).filter("changed")
        .select(*PLAYS_COLUMNS, F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(landings).alias("valid_to"))
    )


def valid_at(moment: Column | dt.datetime) -> Column:
    """Whether a version of the history was the play's row at ``moment``."""
    moment = moment if isinstance(moment, Column) else F.lit(moment)
    return (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))


def plays_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The plays table as it was known at ``moment``. The comparison reaches the scan of a stored history."""
    return history.filter(valid_at(moment)).select(*PLAYS_COLUMNS)


def join_as_of(rows: DataFrame, history: DataFrame, moment: str, on: tuple[str, ...] = ("gameId",)) -> DataFrame:
    """Each of ``rows`` with the plays of its game (or of its play, with ``on`` naming both keys) as they were
    known at its own ``moment``: all columns of ``rows``, and in ``play`` the version.

    A row without a moment, or from before the first landing, has none and is left out. The join is on
    ``on``, so only versions of the same game meet."""
    versions = history.select(
        *[F.col(name).alias(f"_{name}") for name in on], "valid_from", "valid_to", F.struct(*PLAYS_COLUMNS).alias("_play")
    )
    given = rows.select(F.struct(*[F.col(f"`{name}`") for name in rows.columns]).alias("_row"))
    same = F.lit(True)
    for name in on:
        same &= F.col(f"_row.{name}") == F.col(f"_{name}")
    joined = given.join(versions, same & valid_at(F.col(f"_row.{moment}")))
    return joined.select("_row.*", F.col("_play").alias("play"))
