"""Resolve and compare the multiple forecast issues that cover the same time slot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    first,
    greatest,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from skyledger.defaults import REPORT_AS_OF
from skyledger.functions.times import HOUR, as_utc, time_bucket, utc_date
from skyledger.operators.readings import (
    any_rain,
    deduplicate_forecasts,
    distinct_readings,
    filter_not_null,
)
from skyledger.runtime import new_work_path
from skyledger.sources.datasets import read_dataset
from skyledger.sources.snapshots import SnapshotTable

_SLOT_KEYS = ("city_id", "dt")


def get_latest_values(history_df: DataFrame, *measures: str) -> DataFrame:
    """Return the latest `issued_at` per city and slot, with that issue's maximum of each measure.

    Nulls in the latest issue are never filled from older issues.
    """
    latest_values = (
        F.max(struct("issued_at", name))[name].alias(name) for name in measures
    )
    grouped_slots = filter_not_null(history_df, *_SLOT_KEYS).groupBy(*_SLOT_KEYS)
    return grouped_slots.agg(F.max("issued_at").alias("issued_at"), *latest_values)


def get_latest_issues(history_df: DataFrame) -> DataFrame:
    """Return the issue count and the latest issue's measures and conditions per city and slot."""
    measures = ("temp", "temp_max", "temp_min", "humidity", "pop")
    conditions = array_join(sort_array(collect_set("main")), ",").alias("conditions")
    forecasts_df = deduplicate_forecasts(history_df, *measures, conditions)
    slots_df = forecasts_df.groupBy(*_SLOT_KEYS).agg(
        count("*").alias("issues"),
        F.max(struct("issued_at", *measures, "conditions")).alias("newest"),
    )
    latest_cols = (f"newest.{name}" for name in (*measures, "conditions"))
    return slots_df.select(*_SLOT_KEYS, "newest.issued_at", "issues", *latest_cols)


def compute_daily_outlook(history_df: DataFrame) -> DataFrame:
    """Aggregate each slot's latest temperature, rain and gust forecast by city and UTC day."""
    flattened_df = history_df.withColumn("rain_3h", col("rain.3h"))
    slots_df = get_latest_values(
        flattened_df, "temp_min", "temp_max", "rain_3h", "pop", "gust"
    )
    return slots_df.groupBy("city_id", utc_date(col("dt")).alias("date")).agg(
        count("*").alias("slots"),
        F.min("temp_min").alias("low"),
        F.max("temp_max").alias("high"),
        coalesce(F.sum("rain_3h"), lit(0.0)).alias("rain_mm"),
        F.max("pop").alias("max_pop"),
        F.max("gust").alias("max_gust"),
    )


def _merge_issue_segments(segments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive issue segments that share `keys`, including changes at their boundaries.

    Computes running totals over a window and keeps the last row. Most keys have only one row, so
    a `groupBy` would hold nearly all of a task's rows in two hash tables in addition to the sort.
    """
    issue_window = Window.partitionBy(*keys).orderBy("issued_at")
    running_window = issue_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    boundaries_df = segments_df.withColumns(
        {
            "change": F.abs(col("first_temp") - lag("last_temp").over(issue_window)),
            "flipped": col("first_rainy") != lag("last_rainy").over(issue_window),
            "is_last": lead("issued_at").over(issue_window).isNull(),
        }
    )
    totals_df = boundaries_df.withColumns(
        {
            "issues": F.sum("issues").over(running_window),
            **{
                name: first(name).over(running_window)
                for name in ("first_temp", "first_rainy")
            },
            "largest_change": F.max(greatest("largest_change", "change")).over(
                running_window
            ),
            "rain_flips": F.sum("rain_flips").over(running_window)
            + count_if("flipped").over(running_window),
        }
    )
    return totals_df.filter("is_last").select(segments_df.columns)


def compute_slot_revisions(history_df: DataFrame) -> DataFrame:
    """Summarize temperature and rain changes between issues for slots forecast more than once.

    Issues are pre-aggregated by hour to handle skew: a heavily polled slot would overload one task.
    """
    forecasts_df = filter_not_null(
        deduplicate_forecasts(history_df, "temp", any_rain()), "temp"
    )
    segments_df = forecasts_df.withColumns(
        {
            **{
                f"{prefix}_{name}": col(name)
                for prefix in ("first", "last")
                for name in ("temp", "rainy")
            },
            "issues": lit(1),
            "largest_change": lit(0.0),
            "rain_flips": lit(0),
            "hour": time_bucket(unix_seconds("issued_at"), HOUR),
        }
    )
    slots_df = _merge_issue_segments(
        _merge_issue_segments(segments_df, [*_SLOT_KEYS, "hour"]), _SLOT_KEYS
    )
    return slots_df.filter(col("issues") >= 2).select(
        *_SLOT_KEYS, "issues", "first_temp", "last_temp", "largest_change", "rain_flips"
    )


def build_timeline(
    raw_df: DataFrame, history_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Union each city's readings up to `as_of` with the latest forecasts known at that time."""
    as_of = as_utc(as_of)
    is_past = col("dt") <= unix_seconds(lit(as_of))
    observed_df = distinct_readings(raw_df.filter(is_past), "temp", "humidity")
    forecasts_df = history_df.filter(~is_past & (col("issued_at") <= as_of))
    combined_df = get_latest_values(
        forecasts_df, "temp", "humidity", "pop"
    ).unionByName(
        observed_df.withColumnRenamed("id", "city_id"), allowMissingColumns=True
    )
    return combined_df.select(
        "city_id",
        timestamp_seconds("dt").alias("ts"),
        when(is_past, "observed").otherwise("forecast").alias("source"),
        "temp",
        "humidity",
        "pop",
        "issued_at",
    )


def latest_forecast_per_slot(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the latest issue for each city and slot to a snapshot table and return its rows."""
    latest_df = get_latest_issues(read_dataset(spark, data_dir, "forecast_history"))
    return (
        SnapshotTable(spark, path or new_work_path(spark, "newest_issues"))
        .replace(latest_df)
        .read()
    )


def daily_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily outlook, based on the latest forecast for each slot."""
    return compute_daily_outlook(read_dataset(spark, data_dir, "forecast_history"))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each slot's forecast changed between issues."""
    return compute_slot_revisions(read_dataset(spark, data_dir, "forecast_history"))


def combined_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Return a per-city timeline of past readings and the latest forecasts in a common schema."""
    raw_df = read_dataset(spark, data_dir, "raw_readings")
    return build_timeline(
        raw_df, read_dataset(spark, data_dir, "forecast_history"), as_of
    )
