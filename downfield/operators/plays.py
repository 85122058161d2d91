"""Clean plays: quarantine keyless rows, keep one copy per play, type the wallclock.

A game between two requested teams lands once under each team's slice, a file can be read twice,
and a later copy may carry revised values. A play is identified by ``(gameId, id)``; of its
copies the one landed last wins (then the greatest slice key, then the greatest values), so re-running the conversion or
reading rows in another order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions.timeparse import parse_wallclock
from downfield.schema import KEY_COLUMNS, PLAYS_COLUMNS, SOURCE_COLUMNS, TAGGED_COLUMNS

BIG_PLAY_YARDS = 20
# Percent of the distance to gain that make a play a success, on first to fourth down.
SUCCESS_PERCENT = (50, 70, 100, 100)


def has_keys() -> Column:
    """True for rows that carry both parts of the play key."""
    return F.col("gameId").isNotNull() & F.col("id").isNotNull()


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows without a ``gameId`` or ``id``: they cannot be de-duplicated or joined."""
    return raw.filter(~has_keys())


def copy_ranking(with_text: bool = True) -> list[str]:
    """The columns that rank a play's copies, of which the greatest wins: ``landed_at``, then ``team_key``,
    then the stored values in column order, null lowest and NaN highest. The text is compared last, so
    callers that don't return it can leave it out and never read it: copies that differ in nothing
    else are the same to them."""
    values = [c for c in SOURCE_COLUMNS if c != "playText" and c not in KEY_COLUMNS] + ["year", "week"]
    return ["landed_at", "team_key", *values, *(["playText"] if with_text else [])]


def copy_order(with_text: bool = True) -> list[Column]:
    """The order of a play's copies, best first (see ``copy_ranking``)."""
    return [F.col(c).desc_nulls_last() for c in copy_ranking(with_text)]


def latest_copies(raw: DataFrame, with_text: bool = True) -> DataFrame:
    """One row per ``(gameId, id)``: the first in ``copy_order``, so the pick never depends on row order.

    The ``row_number() = 1`` filter lets Spark put a per-partition group limit before the shuffle,
    so each key's copies are cut to one on the map side.
    """
    w = Window.partitionBy(*KEY_COLUMNS).orderBy(*copy_order(with_text))
    return raw.filter(has_keys()).withColumn("_copy_rank", F.row_number().over(w)).filter(
        F.col("_copy_rank") == 1
    ).drop("_copy_rank")


def dedupe_plays(plays: DataFrame) -> DataFrame:
    """One row per ``(gameId, id)`` (see ``latest_copies``); keyless rows are dropped."""
    return latest_copies(plays)


def normalize_plays(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Raw columns to the plays schema: ``wallclock`` parsed to an instant (null when
    unreadable), the slice ``year`` renamed ``season``; slice-only columns dropped except those
    named in ``keep``, which follow the schema columns."""
    cols = [
        parse_wallclock("wallclock").alias("wallclock") if c == "wallclock" else F.col(c)
        for c in SOURCE_COLUMNS
    ]
    return df.select(
        *cols, F.col("year").cast("int").alias("season"), F.col("week").cast("int"), *[F.col(c) for c in keep]
    )


def clean_plays(feed: DataFrame, dedupe: bool = True, with_text: bool = True) -> DataFrame:
    """Raw feed rows to clean plays: keyless rows dropped (see ``rejected_rows``), one copy per
    play, typed wallclock, ``season``/``week`` partition keys. With ``dedupe=False`` every keyed
    copy is kept. Without text, ``playText`` is neither read nor returned."""
    keyed = latest_copies(feed, with_text) if dedupe else feed.filter(has_keys())
    return normalize_plays(keyed).select(*[c for c in PLAYS_COLUMNS if with_text or c != "playText"])


def filter_plays(plays: DataFrame, season: int | None = None, week: int | None = None) -> DataFrame:
    """Optional, ANDed equality filters on the partition keys; ``None`` means no filter. On a
    partitioned plays table these become partition filters."""
    if season is not None:
        plays = plays.filter(F.col("season") == F.lit(season))
    if week is not None:
        plays = plays.filter(F.col("week") == F.lit(week))
    return plays


def is_scrimmage() -> Column:
    """The rollup's only test for a scrimmage play: down and distance both present."""
    return F.col("down").isNotNull() & F.col("distance").isNotNull()


def scrimmage_plays(plays: DataFrame) -> DataFrame:
    """Plays with a down and a distance. Punts and field goals that carry a down, and down 0,
    are kept: only a missing down or distance excludes a play."""
    return plays.filter(is_scrimmage())


def success_flag(percent: tuple[int, int, int, int] = SUCCESS_PERCENT) -> Column:
    """A play succeeds when it gains at least ``percent`` of the distance for its down, first to fourth:
    by default half on first down, 70 on second, and all of it on third or fourth. Compared exactly
    in integers; never null."""
    gain = F.col("yardsGained").cast("long")
    dist = F.col("distance").cast("long")
    down = F.col("down")
    enough = F.lit(False)
    for number, part in enumerate(percent, 1):
        enough = F.when((down == number) & (gain * 100 >= dist * part), True).otherwise(enough)
    return enough


def offense_perspective(plays: DataFrame) -> DataFrame:
    """Plays seen from the offense: ``team`` = offense, ``opponent`` = defense, ``is_home`` =
    (home = offense), null when either is null; with the keys and the five play measures."""
    return plays.select(
        "gameId", "id", "season", "week",
        F.col("offense").alias("team"), F.col("defense").alias("opponent"),
        (F.col("home") == F.col("offense")).alias("is_home"),
        "yardsGained", "ppa", "scoring", "down", "distance",
    )


def third_down_flags() -> tuple[Column, Column]:
    """(is_third_down, is_third_down_conversion); the conversion is null on a third down with a
    null gain."""
    down = F.col("down")
    return down == 3, (down == 3) & (F.col("yardsGained") >= F.col("distance"))


def big_play_flag(yards: int = BIG_PLAY_YARDS) -> Column:
    """A gain of at least ``yards``; null on a null gain."""
    return F.col("yardsGained") >= F.lit(yards)


def tag_plays(plays: DataFrame, big_play_yards: int = BIG_PLAY_YARDS) -> DataFrame:
    """Scrimmage plays from the offense's view with success, third-down, conversion and big-play
    flags. A null gain leaves the conversion (on third down) and big-play flags null."""
    third, conversion = third_down_flags()
    return offense_perspective(scrimmage_plays(plays)).select(
        "*",
        success_flag().alias("is_success"),
        third.alias("is_third_down"),
        conversion.alias("is_third_down_conversion"),
        big_play_flag(big_play_yards).alias("is_big_play"),
    ).select(*TAGGED_COLUMNS)
