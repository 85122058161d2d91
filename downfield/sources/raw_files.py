"""Reading a raw store laid out one file per slice: ``{root}/year=Y/week=W/{team_key}_plays.json``,
each file one JSON array of plays (usually on one line).

Two readers, for two needs:

* ``scan_raw_plays`` is lenient, like Spark's JSON source: each array element becomes a row under
  the fixed schema, unknown fields are ignored, a mistyped field is null, and a file Spark cannot
  parse at all shows up as an all-null row. ``year`` and ``week`` come from the folder names, and
  a season filter prunes folders before any file is opened.
* ``read_raw_bodies`` returns each file's whole text as one body, for the strict decoder and
  record splitter in ``sources.payloads`` (which also accept pretty-printed arrays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from downfield.schema import RAW_PLAY_SCHEMA

SLICE_FILE_GLOB = "*_plays.json"
# The slice's team key is the file name without the suffix.
SLICE_FILE_NAME = r"^(.+)_plays\.json$"


def _file_team_key() -> F.Column:
    # The metadata file name is URL-encoded; '+' is a literal plus in the stored name.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(name, SLICE_FILE_NAME, 1)


def scan_raw_plays(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """Raw plays of one season (or all) with the fixed 27-field schema, plus year, week, the
    slice's team key and when its file was written, which is all that ``clean_plays`` needs."""
    schema = StructType(
        RAW_PLAY_SCHEMA.fields + [StructField("year", IntegerType()), StructField("week", IntegerType())]
    )
    df = spark.read.schema(schema).option("pathGlobFilter", SLICE_FILE_GLOB).json(root)
    if season is not None:
        df = df.filter(F.col("year") == F.lit(int(season)))
    return df.withColumns({"team_key": _file_team_key(), "landed_at": F.col("_metadata.file_modification_time")})


def read_raw_bodies(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """One row per slice file: a synthetic ``fetch_id`` (stable per path), year, week, the team
    key as ``team``, the path and the whole file text as ``body``."""
    # wholetext must go through text()'s own argument, which would otherwise reset the option.
    df = spark.read.schema("value string, year int, week int").text(
        root, wholetext=True, pathGlobFilter=SLICE_FILE_GLOB
    )
    if season is not None:
        df = df.filter(F.col("year") == F.lit(int(season)))
    path = F.col("_metadata.file_path")
    return df.select(
        F.xxhash64(path).alias("fetch_id"),
        "year",
        "week",
        _file_team_key().alias("team"),
        path.alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def scan_raw_file_inferred(spark: SparkSession, path: str) -> tuple[StructType, DataFrame]:
    """One slice file read with a schema inferred from its data (integers infer as bigint): the
    schema and the key play fields."""
    df = spark.read.json(path)
    wanted = [c for c in ["id", "playType", "yardsGained", "down", "distance"] if c in df.columns]
    return df.schema, df.select(*wanted)
