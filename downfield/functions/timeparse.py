"""Parsing of the source's ``wallclock`` text into an instant.

The source sends ISO-8601 date-times, mostly ``YYYY-MM-DDTHH:MM:SS.000Z``, sometimes with a
numeric offset such as ``-04:00``, and sometimes junk (``TBD``, ``soon``, an empty string, a bare
``00:00``). Spark's lenient timestamp parser accepts a bare time (today's date) or a bare date, so
the text is first checked against the ISO shape; text without an offset is read as UTC whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' (or a space), hours and minutes, optional seconds and fraction, optional zone.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
ZONE_SUFFIX = r"(Z|[+-]\d{2}(:?\d{2})?)\z"
OFFSET_SUFFIX = r"[+-]\d{2}(:?\d{2})?\z"
# Date and time up to the minute with no seconds after it, and digits past the microseconds.
WITHOUT_SECONDS = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?!:)"
PAST_MICROSECONDS = r"(\.\d{6})\d+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_datetime(text: Column | str) -> Column:
    """True when the text has the ISO-8601 date-time shape; null for null text."""
    return _col(text).rlike(ISO_DATETIME)


def parse_wallclock(text: Column | str) -> Column:
    """ISO-8601 text to a timestamp. A trailing ``Z`` or numeric offset is honoured, no zone
    means UTC, and anything else (null, empty, a bare date or time, words) gives null."""
    t = F.regexp_replace(_col(text), WITHOUT_SECONDS, "$1:00")
    t = F.regexp_replace(t, PAST_MICROSECONDS, "$1")
    zoned = F.when(t.rlike(ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(is_iso_datetime(text), F.try_to_timestamp(zoned)).cast("timestamp")


def is_readable_wallclock(text: Column | str) -> Column:
    """True when ``parse_wallclock`` gives an instant; false for unreadable or null text."""
    return parse_wallclock(text).isNotNull()


def has_numeric_offset(text: Column | str) -> Column:
    """True when the text ends in a numeric UTC offset such as ``-04:00``."""
    return F.coalesce(_col(text).rlike(OFFSET_SUFFIX), F.lit(False))
