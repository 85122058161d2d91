"""Captured response bodies: decoding, strict record splitting, previews, and landing them in
the raw store.

A body is meant to be one JSON array of play objects. Bodies are parsed with built-in VARIANT
expressions and exploded with their positions, so a bad element is isolated to its own row and
a pretty-printed array reads the same as a compact one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from downfield.functions.keys import slice_path, team_key
from downfield.functions.payload import (
    body_elements,
    decode_fields,
    element_fields,
    fields_type_mismatch,
    json_type,
    wrong_type,
)
from downfield.schema import RAW_PLAY_SCHEMA, SOURCE_COLUMNS
from downfield.sources.tables import path_exists

SLICE_COLUMNS = ["year", "week", "team"]


def _with_elements(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """The payloads with their elements as ``_els``. JSON lets an object repeat a name, and the last value
    counts; Spark reads such text only with a setting, which is made in the session."""
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return payloads.withColumn("_els", body_elements(body_col))


def _of_slice(payloads: DataFrame, year: int | None, week: int | None, team: str | None) -> DataFrame:
    """The payloads of one slice, or of several if some of its parts are None."""
    for column, wanted in (("year", year), ("week", week), ("team", team)):
        if wanted is not None:
            payloads = payloads.filter(F.col(column) == wanted)
    return payloads


def _exploded(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per element of every body that is a valid JSON array: fetch_id, slice, pos, the
    element ``el`` and its fields ``f`` (computed once per element)."""
    return _with_elements(payloads, body_col).select(
        "fetch_id", *SLICE_COLUMNS, F.posexplode("_els").alias("pos", "el")
    ).withColumn("f", element_fields("el"))


def decode_payloads(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Typed play rows from response bodies: fetch_id, pos, the request's year, week and team,
    then the 27 source fields. A body that is not one JSON array, or ``[]``, gives no rows; a
    field absent, null or of the wrong JSON type is null; unknown fields are ignored."""
    fields = decode_fields("f")
    return _exploded(payloads, body_col).select(
        "fetch_id", F.col("pos").cast("int"), *SLICE_COLUMNS, *[fields[c] for c in SOURCE_COLUMNS]
    )


def split_corrupt_records(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Every element classified good or rejected, plus one rejected row (pos null) per body that
    is not a JSON array. Reasons, first match: unparseable_body, type_mismatch, missing_key.
    Each body is parsed once: a broken body becomes a single placeholder element."""
    parsed = _with_elements(payloads, body_col).select("fetch_id", "_els")
    broken = F.col("_els").isNull()
    placeholder = F.array(F.lit(None).cast("variant"))
    rows = parsed.select(
        "fetch_id", broken.alias("_broken"),
        F.posexplode(F.when(broken, placeholder).otherwise(F.col("_els"))).alias("_pos", "el"),
    ).withColumn("f", element_fields("el"))
    fields = decode_fields("f")
    game_id = F.when(~F.col("_broken"), fields["gameId"])
    play_id = F.when(~F.col("_broken"), fields["id"])
    reason = (
        F.when(F.col("_broken"), "unparseable_body")
        .when(fields_type_mismatch("f"), "type_mismatch")
        .when(fields["gameId"].isNull() | fields["id"].isNull(), "missing_key")
    )
    return rows.select(
        "fetch_id",
        F.when(~F.col("_broken"), F.col("_pos")).cast("int").alias("pos"),
        F.when(reason.isNull(), "good").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        game_id.cast("long").alias("gameId"),
        play_id.cast("string").alias("id"),
    )


@dataclass(frozen=True)
class SplitResult:
    path: str
    good: int
    rejected: int

    @property
    def quarantine_path(self) -> str:
        """The rejected records, with their reason."""
        return f"{self.path}/status=rejected"


def write_split_records(records: DataFrame, path: str) -> SplitResult:
    """Write the output of ``split_corrupt_records`` partitioned by status, so the
    ``status=rejected`` folder is the quarantine, and count both sides in the same pass."""
    obs = Observation("split_records")
    observed = records.observe(
        obs,
        F.count_if(F.col("status") == "good").alias("good"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )
    observed.write.mode("overwrite").partitionBy("status").parquet(path)
    return SplitResult(path, int(obs.get["good"]), int(obs.get["rejected"]))


def read_split_records(spark: SparkSession, result: SplitResult) -> DataFrame:
    return spark.read.parquet(result.path).select("fetch_id", "pos", "status", "reason", "gameId", "id")


def preview_raw_slices(payloads: DataFrame, n: int = 3, body_col: str = "body") -> DataFrame:
    """Per body, its first ``n`` plays and total play count: position, id, playType,
    yardsGained, down and distance, decoded as in ``decode_payloads``."""
    fields = decode_fields("f")
    parsed = _with_elements(payloads, body_col).select("fetch_id", *SLICE_COLUMNS, "_els")
    return parsed.select(
        "fetch_id", *SLICE_COLUMNS, F.size("_els").alias("total_plays"),
        F.posexplode(F.slice("_els", 1, n)).alias("pos", "el"),
    ).withColumn("f", element_fields("el")).select(
        "fetch_id", *SLICE_COLUMNS, F.col("pos").cast("int"), F.col("total_plays").cast("int"),
        fields["id"], fields["playType"], fields["yardsGained"], fields["down"], fields["distance"],
    )


def scan_raw_inferred(
    payloads: DataFrame, body_col: str = "body", year: int | None = None, week: int | None = None, team: str | None = None
) -> DataFrame:
    """Per body, with no schema given: the schema inferred from all of its elements (merged
    across elements), the element count, and each element's key play fields under the inferred
    types (integers read as bigint, as schema inference gives). ``year``, ``week`` and ``team`` choose
    the bodies of one slice, or of several if some are left out; no other body is parsed."""
    elements = _exploded(_of_slice(payloads, year, week, team), body_col)
    per_body = elements.groupBy("fetch_id").agg(
        F.schema_of_variant_agg("el").alias("inferred_schema"),
        F.count(F.lit(1)).alias("plays"),
    )
    key_fields = elements.select(
        "fetch_id", *SLICE_COLUMNS, F.col("pos").cast("int"),
        F.try_variant_get("el", "$.id", "string").alias("id"),
        F.try_variant_get("el", "$.playType", "string").alias("playType"),
        F.try_variant_get("el", "$.yardsGained", "bigint").alias("yardsGained"),
        F.try_variant_get("el", "$.down", "bigint").alias("down"),
        F.try_variant_get("el", "$.distance", "bigint").alias("distance"),
    )
    return key_fields.join(per_body, on="fetch_id", how="inner")


def infer_slice_schemas(
    payloads: DataFrame, body_col: str = "body", year: int | None = None, week: int | None = None, team: str | None = None
) -> DataFrame:
    """The schema each body really has: per field found in its elements, and per source field, how many
    elements have it, in how many it is JSON null, its other JSON types, and a status: ``unknown`` (not a
    source field), ``missing`` (no value), ``mistyped`` (some value of a wrong type) or ``ok``. Names are
    matched exactly. ``year``, ``week`` and ``team`` choose bodies as in ``scan_raw_inferred``."""
    elements = _with_elements(_of_slice(payloads, year, week, team), body_col).select(
        "fetch_id", *SLICE_COLUMNS, F.size("_els").cast("long").alias("elements"), F.posexplode("_els").alias("_pos", "el")
    )
    # The first element also brings every source field without a value, so absent ones get a row.
    listed = F.array(*[F.struct(F.lit(n).alias("key"), F.lit(None).cast("variant").alias("value")) for n in SOURCE_COLUMNS])
    nothing = F.slice(listed, 1, 0)
    found = F.coalesce(F.map_entries(F.try_variant_get("el", "$", "map<string,variant>")), nothing)
    fields = elements.select(
        "fetch_id", *SLICE_COLUMNS, "elements",
        F.inline(F.concat(found, F.when(F.col("_pos") == 0, listed).otherwise(nothing))).alias("field", "value"),
    )
    value = F.col("value")
    per_field = fields.groupBy("fetch_id", *SLICE_COLUMNS, "elements", "field").agg(
        F.count_if(value.isNotNull()).alias("present"),
        F.count_if(F.is_variant_null(value)).alias("nulls"),
        F.array_sort(F.collect_set(json_type(value))).alias("json_types"),
        F.bool_or(wrong_type("field", value)).alias("_wrong"),
    )
    status = (
        F.when(~F.col("field").isin(SOURCE_COLUMNS), "unknown")
        .when(F.col("present") == F.col("nulls"), "missing")
        .when(F.col("_wrong"), "mistyped")
        .otherwise("ok")
    )
    return per_field.select(
        "fetch_id", *SLICE_COLUMNS, "field", "elements", "present", "nulls", "json_types", status.alias("status")
    )


# ---------------------------------------------------------------------------------------------
# Landing captured bodies in the raw store
# ---------------------------------------------------------------------------------------------

# A file of one slice written by Spark, which names it part-*.txt: JSON Lines, or a body as received in a
# folder that tells when it was fetched.
LANDED_FILE_PATTERN = r"/year=(\d+)/week=(\d+)/team_key=([^/]+)/(?:fetched_us=[^/]+/)?part-[^/]+$"


def list_raw_store(spark: SparkSession, raw_root: str) -> DataFrame:
    """Slices present under a raw root written by ``land_payload_slices`` or ``store_slice_files``: year, week, team_key,
    bytes and the slice's logical path. Only file metadata is read. A missing root is empty."""
    if not path_exists(spark, raw_root):
        return spark.createDataFrame([], "year int, week int, team_key string, bytes long, path string")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part-*")
        .load(raw_root)
        .select("path", "length")
    )
    p = F.col("path")
    # Spark escapes a few characters of partition values as %XX; '+' is never escaped.
    key = F.url_decode(F.replace(F.regexp_extract(p, LANDED_FILE_PATTERN, 3), F.lit("+"), F.lit("%2B")))
    parsed = files.filter(p.rlike(LANDED_FILE_PATTERN)).select(
        F.regexp_extract(p, LANDED_FILE_PATTERN, 1).try_cast("int").alias("year"),
        F.regexp_extract(p, LANDED_FILE_PATTERN, 2).try_cast("int").alias("week"),
        key.alias("team_key"),
        F.col("length"),
    )
    parsed = parsed.filter(F.col("year").isNotNull() & F.col("week").isNotNull())
    return parsed.groupBy("year", "week", "team_key").agg(F.sum("length").cast("long").alias("bytes")).withColumn(
        "path", slice_path("year", "week", "team_key")
    )


def slices_to_land(payloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Per slice not yet stored: its latest captured body (latest fetched_at, then greatest
    fetch_id), kept only when it is a non-empty JSON array; with the element array and count, and the body itself."""
    keyed = _with_elements(payloads).withColumn("team_key", team_key("team")).withColumn(
        "path", slice_path("year", "week", "team_key")
    )
    pending = keyed.join(stored.select("path"), on="path", how="left_anti")
    w = Window.partitionBy("year", "week", "team_key").orderBy(
        F.col("fetched_at").desc_nulls_last(), F.col("fetch_id").desc_nulls_last()
    )
    latest = pending.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    return latest.select(
        "year", "week", "team_key", "path", F.col("_els").alias("elements"), "fetched_at", "body",
    ).filter(F.col("elements").isNotNull() & (F.size("elements") > 0)).withColumn(
        "n_plays", F.size("elements").cast("int")
    )


def land_payload_slices(
    spark: SparkSession, payloads: DataFrame, stored: DataFrame, raw_root: str, staging_path: str
) -> DataFrame:
    """Land each captured non-empty response that is not yet stored as raw JSON under
    ``raw_root/year=/week=/team_key=``, one JSON element per line; return the landed slices
    (year, week, team_key, path, n_plays).

    The slices to land are first written to ``staging_path``, so the returned rows are exactly
    what this run wrote. The raw write uses dynamic partition overwrite: a slice written by an
    interrupted earlier attempt is replaced, never doubled. A failed write raises.
    """
    slices_to_land(payloads, stored).drop("fetched_at", "body").write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    lines = staged.select(
        "year", "week", "team_key", F.explode("elements").alias("el")
    ).select("year", "week", "team_key", F.to_json("el").alias("value"))
    (
        # Rebalance on the slice keys: a slice's lines go to few files, and adaptive execution
        # splits an unusually large slice over several tasks.
        lines.hint("rebalance", "year", "week", "team_key")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "week", "team_key")
        .text(raw_root)
    )
    return staged.select("year", "week", "team_key", "path", "n_plays")


def store_slice_files(payloads: DataFrame, stored: DataFrame, raw_root: str) -> None:
    """Store the latest non-empty body of each slice not in ``stored`` as received, one raw JSON file per
    slice under its year, week, team key and fetch time. Files appear whole and none is ever replaced, so
    a run that was stopped goes on where it was."""
    files = slices_to_land(payloads, stored).select(
        F.col("body").alias("value"), "year", "week", "team_key", F.unix_micros("fetched_at").alias("fetched_us")
    )
    files.write.mode("append").partitionBy("year", "week", "team_key", "fetched_us").text(raw_root)


def read_slice_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """The files of ``store_slice_files``: year, week, team_key, landed_at (when fetched) and the body."""
    files = spark.read.schema("body string, year int, week int, team_key string, fetched_us long")
    return files.text(raw_root, wholetext=True).select(
        "year", "week", "team_key", F.timestamp_micros("fetched_us").alias("landed_at"), "body"
    )


def slice_file_plays(files: DataFrame) -> DataFrame:
    """The plays in slice files as feed rows: the 27 source fields decoded as in ``decode_payloads``, then
    year, week, team_key and landed_at of the file."""
    fields = decode_fields("f")
    place = ["year", "week", "team_key", "landed_at"]
    elements = _with_elements(files).select(*place, F.explode("_els").alias("el"))
    return elements.withColumn("f", element_fields("el")).select(*[fields[c] for c in SOURCE_COLUMNS], *place)


def read_raw_store(spark: SparkSession, raw_root: str, season: int | None = None) -> DataFrame:
    """Raw plays landed by ``land_payload_slices``, read leniently with the fixed 27-field schema
    (unknown fields ignored, missing or mistyped ones null); year, week and team_key come from
    the folder names, and a season filter prunes folders before any file is opened."""
    schema = StructType(
        RAW_PLAY_SCHEMA.fields
        + [StructField("year", IntegerType()), StructField("week", IntegerType()),
           StructField("team_key", StringType())]
    )
    df = spark.read.schema(schema).option("pathGlobFilter", "part-*").json(raw_root)
    if season is not None:
        df = df.filter(F.col("year") == F.lit(int(season)))
    return df
