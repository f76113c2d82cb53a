"""City identity checks: attribute history, ambiguous names and location-to-city resolution."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    pandas_udf,
    timestamp_seconds,
)

from skyledger.functions.times import WEEK, time_bucket
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranking import get_max_row_per_key, highest
from skyledger.operators.readings import filter_not_null
from skyledger.operators.replies import (
    CURRENT_FEED,
    filter_listed_locations,
    parse_valid_documents,
)
from skyledger.operators.sequences import in_sequence, runs
from skyledger.runtime import materialize, new_work_path
from skyledger.sources.datasets import read_dataset
from skyledger.sources.snapshots import SnapshotTable

_TRACKED_ATTRIBUTES = ("name", "timezone", "lat", "lon")


def build_city_versions(raw_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 city versions, one per change of name, UTC offset or coordinates."""
    attributes_df = filter_not_null(raw_df, "id", "dt", *_TRACKED_ATTRIBUTES).select(
        "id", "dt", *_TRACKED_ATTRIBUTES
    )
    deduplicated_df = get_max_row_per_key(
        attributes_df, ["id", "dt"], _TRACKED_ATTRIBUTES
    )
    periods_df = runs(
        deduplicated_df,
        ["id"],
        ["dt"],
        time_bucket(col("dt"), WEEK),
        _TRACKED_ATTRIBUTES,
    )
    week_bucket = time_bucket(col("first_dt"), WEEK)
    return in_sequence(
        materialize(periods_df), ["id"], ["first_dt"], week_bucket
    ).select(
        "id",
        col("position").cast("int").alias("version"),
        *_TRACKED_ATTRIBUTES,
        timestamp_seconds("first_dt").alias("valid_from"),
        timestamp_seconds("following").alias("valid_to"),
    )


def _normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    return (
        "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        .upper()
        .strip(" ")
    )


def find_ambiguous_city_names(history_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Find names with multiple city IDs or spellings, ignoring case, accents and outer spaces."""

    # Spark has no Unicode normalization. The UDF runs only once per distinct (id, name) pair.
    @pandas_udf("string")
    def normalize_name_udf(names: pd.Series) -> pd.Series:
        return names.map(_normalize_name)

    names_df = history_df.select(col("city_id").alias("id"), "name").union(
        raw_df.select("id", "name")
    )
    distinct_names_df = materialize(filter_not_null(names_df, "id", "name").distinct())
    name_stats_df = distinct_names_df.groupBy(
        normalize_name_udf("name").alias("folded_name")
    ).agg(
        count_distinct("id").alias("cities"),
        count_distinct("name").alias("spellings"),
        F.min("id").alias("first_city_id"),
        F.min("name").alias("first_spelling"),
    )
    return name_stats_df.where((col("cities") > 1) | (col("spellings") > 1))


def resolve_location_cities(
    locations_df: DataFrame, replies_df: DataFrame
) -> DataFrame:
    """Resolve each location to the most frequent city ID in its replies.

    A location with zero `votes` is unknown to the API, one with multiple `candidates` is
    ambiguous, and one with `duplicate_of` set causes redundant requests.
    """
    reply_cities_df = parse_valid_documents(replies_df, CURRENT_FEED).select(
        "reply_id", "location_id", "id"
    )
    counts_df = (
        filter_not_null(reply_cities_df, "id")
        .distinct()
        .groupBy("location_id", "id")
        .count()
    )
    resolved_df = counts_df.groupBy("location_id").agg(
        highest(col("count"), col("id"))["name"].alias("city_id"),
        F.sum("count").alias("votes"),
        count("*").alias("candidates"),
    )
    resolved_df = materialize(filter_listed_locations(resolved_df, locations_df))
    canonical_df = resolved_df.groupBy("city_id").agg(
        F.min("location_id").alias("first_location")
    )
    return locations_df.join(
        join_lookup(resolved_df, canonical_df, ["city_id"]), "location_id", "left"
    ).select(
        "location_id",
        "city_id",
        *(coalesce(name, lit(0)).alias(name) for name in ("votes", "candidates")),
        nullif("first_location", "location_id").alias("duplicate_of"),
    )


def city_attribute_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 city table, tracking name, UTC offset and coordinates."""
    versions_df = build_city_versions(read_dataset(spark, data_dir, "raw_readings"))
    return (
        SnapshotTable(spark, path or new_work_path(spark, "cities"))
        .replace(versions_df)
        .read()
    )


def namesake_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shared or inconsistently spelled city names, which distort reports grouped by name."""
    history_df = read_dataset(spark, data_dir, "forecast_history")
    return find_ambiguous_city_names(
        history_df, read_dataset(spark, data_dir, "raw_readings")
    )


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map listed locations to cities, identifying unknown, ambiguous and duplicate locations."""
    locations_df = read_dataset(spark, data_dir, "locations")
    return resolve_location_cities(
        locations_df, read_dataset(spark, data_dir, CURRENT_FEED.dataset)
    )
