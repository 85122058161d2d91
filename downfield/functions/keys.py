"""Slice keys and raw-store paths.

A slice is the plays one request returns: one team's games in one season and week. Its file
key replaces every space in the team name with ``_`` and keeps everything else (case, ``&``,
accents) as it is; the raw store holds it at ``raw/year={year}/week={week}/{team_key}_plays.json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw-store layout of one landed slice file.
SLICE_PATH_FORMAT = "raw/year=%d/week=%d/%s_plays.json"
# A slice file path, anchored at both ends: year, week and team key are captured.
SLICE_PATH_PATTERN = r"^raw/year=(\d+)/week=(\d+)/([^/]+)_plays\.json\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def team_key(team: Column | str) -> Column:
    """Team name with every space replaced by an underscore."""
    return F.replace(_col(team), F.lit(" "), F.lit("_"))


def slice_path(year: Column | str, week: Column | str, key: Column | str) -> Column:
    """Raw-store path of a slice file."""
    return F.format_string(SLICE_PATH_FORMAT, _col(year), _col(week), _col(key))


def parse_slice_path(path: Column | str) -> dict[str, Column]:
    """``year``, ``week`` and ``team_key`` of a slice-file path; all null for any other path."""
    p = _col(path)
    matches = p.rlike(SLICE_PATH_PATTERN)
    return {
        "year": F.when(matches, F.regexp_extract(p, SLICE_PATH_PATTERN, 1).try_cast("int")),
        "week": F.when(matches, F.regexp_extract(p, SLICE_PATH_PATTERN, 2).try_cast("int")),
        "team_key": F.when(matches, F.regexp_extract(p, SLICE_PATH_PATTERN, 3)),
    }


def null_aware_parts(col: Column, dtype) -> list[Column]:
    """Columns to hash so that nulls count: Spark's hash functions skip null inputs, so
    ``(null, 5)`` and ``(5, null)`` would hash alike. A never-null flag goes before every value,
    and a struct is expanded into its fields."""
    from pyspark.sql.types import StructType

    if isinstance(dtype, StructType):
        parts = [col.isNull()]
        for f in dtype.fields:
            parts += null_aware_parts(col.getField(f.name), f.dataType)
        return parts
    return [col.isNull(), col]


def row_hash(columns: list[tuple[str, object]]) -> Column:
    """A 96-bit, null-aware hash of the named columns (typed ``(name, dtype)`` pairs)."""
    parts: list[Column] = []
    for name, dtype in columns:
        parts += null_aware_parts(F.col(name), dtype)
    return F.struct(F.xxhash64(*parts).alias("h64"), F.hash(*parts).alias("h32"))
