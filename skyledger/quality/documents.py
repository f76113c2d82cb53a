"""Schema profiling, type coercion and unit normalization for API documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    from_json,
    schema_of_variant,
    when,
)

from skyledger.functions.documents import prevent_inlining, is_json_object
from skyledger.functions.shapes import split_path_and_type, infer_json_shape
from skyledger.functions.weather import to_celsius, to_metres_per_second, unit_system
from skyledger.operators.flatten import flatten_current_outer
from skyledger.operators.joins import join_lookup
from skyledger.operators.replies import (
    CURRENT_FEED,
    HTTP_OK,
    union_feeds,
    parse_valid_documents,
)
from skyledger.quality.replies import read_feeds
from skyledger.sources.datasets import read_dataset

# Parse integers as strings. Parse doubles as variants to distinguish 1e2 from "1e2".
_VARIANT_SCHEMA = """
    id STRING, dt STRING, visibility STRING,
    main STRUCT<temp VARIANT, temp_max VARIANT, temp_min VARIANT, humidity STRING, pressure STRING>
"""
# Any value can be parsed as a string, including those a variant cannot represent.
_STRING_SCHEMA = _VARIANT_SCHEMA.replace("VARIANT", "STRING")
_TARGET_FIELD_TYPES = {
    "id": "bigint",
    "dt": "bigint",
    "visibility": "int",
    "main.temp": "double",
    "main.temp_max": "double",
    "main.temp_min": "double",
    "main.humidity": "int",
    "main.pressure": "int",
}


def _coerce_value(value: Column, sql_type: str) -> Column:
    if sql_type != "double":
        return when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast(sql_type))
    text = value.try_cast("string")
    is_numeric = (schema_of_variant(value) != "STRING") | text.rlike(
        r"\A-?[0-9]+(\.[0-9]+)?\z"
    )
    return when(is_numeric, text.try_cast("double"))


def conform_types(replies_df: DataFrame) -> DataFrame:
    """Cast the main fields of each distinct reply to their declared types.

    Plain numeric strings are coerced. Values that cannot be converted become null and are counted
    in `lost_fields`, so one bad field does not invalidate the whole document.
    """
    valid_df = replies_df.filter(
        (col("status") == HTTP_OK) & is_json_object(col("body"))
    )
    parsed_df = valid_df.select(
        "reply_id",
        prevent_inlining(from_json("body", _VARIANT_SCHEMA)).alias("loose"),
        prevent_inlining(from_json("body", _STRING_SCHEMA)).alias("text"),
    )
    fields = {
        path: _coerce_value(col(f"loose.{path}"), sql_type)
        for path, sql_type in _TARGET_FIELD_TYPES.items()
    }
    cast_failures = (
        col(f"text.{path}").isNotNull() & value.isNull()
        for path, value in fields.items()
    )
    failure_count = sum(failure.cast("int") for failure in cast_failures).alias(
        "lost_fields"
    )
    columns = (
        value.alias(path.removeprefix("main.")) for path, value in fields.items()
    )
    return parsed_df.select("reply_id", *columns, failure_count).distinct()


def profile_schema(replies_df: DataFrame) -> DataFrame:
    """Return the document count and first/last seen times per `feed`, JSON path and type.

    Spark's schema inference merges types and cannot tell when a field first appeared. Reducing each
    document to its shape instead avoids shuffling the bodies and explodes each shape only once.
    """
    shape_stats_df = (
        replies_df.filter((col("status") == HTTP_OK) & is_json_object(col("body")))
        .withColumn("shape", prevent_inlining(infer_json_shape(col("body"))))
        .select("feed", "reply_id", "fetched_at", "shape")
        .distinct()
        .groupBy("feed", "shape")
        .agg(
            count("*").alias("documents"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    entries_df = shape_stats_df.withColumn("entry", explode("shape"))
    return entries_df.groupBy("feed", *split_path_and_type(col("entry"))).agg(
        F.sum("documents").alias("documents"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def convert_to_metric_units(
    locations_df: DataFrame, replies_df: DataFrame
) -> DataFrame:
    """Convert each distinct valid reply's temperatures to Celsius and wind speed to m/s."""
    temp_cols = ("temp", "temp_max", "temp_min", "feels_like")
    measures_df = parse_valid_documents(replies_df, CURRENT_FEED).select(
        "reply_id",
        "location_id",
        "id",
        "dt",
        *(f"main.{name}" for name in temp_cols),
        "wind.speed",
    )
    location_units_df = locations_df.select(
        "location_id", unit_system(col("units")).alias("source_units")
    )
    units = col("source_units")
    joined_df = join_lookup(measures_df.distinct(), location_units_df, ["location_id"])
    return joined_df.select(
        "reply_id",
        "id",
        "dt",
        units,
        *(to_celsius(col(name), units).alias(name) for name in temp_cols),
        to_metres_per_second(col("speed"), units).alias("speed"),
    )


def explode_payload_conditions(payloads_df: DataFrame) -> DataFrame:
    """Explode each distinct payload's conditions with positions, keeping payloads with none."""
    columns = (
        "payload_id position conditions id dt temp weather_id main description".split()
    )
    return flatten_current_outer(payloads_df, columns).distinct()


def conform_loose_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce loosely typed replies to the declared types, setting invalid values to null."""
    return conform_types(read_dataset(spark, data_dir, CURRENT_FEED.dataset))


def infer_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in both feeds, including when each first appeared."""
    return profile_schema(union_feeds(read_feeds(spark, data_dir)))


def normalize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert replies requested in imperial or standard units to metric."""
    locations_df = read_dataset(spark, data_dir, "locations")
    return convert_to_metric_units(
        locations_df, read_dataset(spark, data_dir, CURRENT_FEED.dataset)
    )


def list_payload_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed payloads' conditions so that each reading can be counted exactly once."""
    return explode_payload_conditions(read_dataset(spark, data_dir, "landed_payloads"))
