"""Completeness checks: landing-to-raw reconciliation, load audits and history coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    date_add,
    instr,
    length,
    lit,
    lpad,
    nullif,
    regexp_count,
    regexp_extract_all,
    unix_seconds,
    when,
)

from skyledger.defaults import REPORT_PERIOD
from skyledger.functions.times import DAY, Period, utc_date
from skyledger.operators.medians import compute_medians
from skyledger.operators.readings import READING_KEY, distinct_readings, filter_not_null
from skyledger.runtime import materialize
from skyledger.sources.datasets import read_dataset

_DAYS_PER_MASK = 60


def reconcile(payloads_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Count readings per UTC day that match, differ or are missing between landing and raw.

    A landing-only reading is `waiting`, or `unloadable` if it has no condition to flatten.
    """
    is_loadable = coalesce(F.max(array_size("weather") > 0), lit(False)).alias(
        "loadable"
    )
    landed_df = distinct_readings(
        payloads_df, F.max("main.temp").alias("landed_temp"), is_loadable
    )
    loaded_df = distinct_readings(raw_df, "temp").withColumn("loaded", lit(True))
    state = (
        when(col("loadable").isNull(), "raw_only")
        .when(col("loaded") & col("temp").eqNullSafe(col("landed_temp")), "agreeing")
        .when(col("loaded"), "differing")
        .when(col("loadable"), "waiting")
        .otherwise("unloadable")
    )
    readings_df = landed_df.join(loaded_df, list(READING_KEY), "full").withColumn(
        "state", state
    )
    states = ("agreeing", "differing", "raw_only", "waiting", "unloadable")
    return readings_df.groupBy(utc_date(col("dt")).alias("date")).agg(
        *(count_if(col("state") == name).alias(name) for name in states)
    )


def audit_loads(raw_df: DataFrame, late_after_seconds: int = 6 * DAY) -> DataFrame:
    """Summarize each load: row count, new and duplicate readings, and the lag of new readings."""
    has_null_key = col("id").isNull() | col("dt").isNull()
    key_counts_df = materialize(raw_df.groupBy(*READING_KEY, "loaded_at").count())
    loads_df = key_counts_df.groupBy("loaded_at").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(has_null_key, col("count")).otherwise(0)).alias("keyless_rows"),
        count_if(~has_null_key).alias("readings"),
    )
    lag = (unix_seconds("loaded_at") - col("dt")).cast("double").alias("lag")
    first_loads_df = distinct_readings(
        key_counts_df, F.min("loaded_at").alias("loaded_at")
    )
    lag_counts_df = materialize(first_loads_df.groupBy("loaded_at", lag).count())
    late_by_load = lag_counts_df.filter(col("lag") > late_after_seconds).groupBy(
        "loaded_at"
    )
    new_count = coalesce("size", lit(0))
    return (
        loads_df.join(
            compute_medians(lag_counts_df, ["loaded_at"], "lag"), "loaded_at", "left"
        )
        .join(late_by_load.agg(F.sum("count").alias("late")), "loaded_at", "left")
        .select(
            "loaded_at",
            "row_count",
            "keyless_rows",
            new_count.alias("new_readings"),
            (col("readings") - new_count).alias("repeated_readings"),
            coalesce("late", lit(0)).alias("late_readings"),
            col("median").alias("median_lag_seconds"),
        )
    )


def compute_coverage(history_df: DataFrame, period: Period) -> DataFrame:
    """Count each city's days with a temperature in `period` and summarize the gaps.

    A single aggregation builds a bitmap of days, which is parsed as a string such as `1100111`.
    """
    is_covered = period.covers(col("dt")) & col("temp").isNotNull()
    day_index = when(is_covered, period.day_number(utc_date(col("dt"))))
    masks = []
    for first_day in range(0, period.days, _DAYS_PER_MASK):
        width = min(_DAYS_PER_MASK, period.days - first_day)
        last_day = first_day + width - 1
        bit = call_function("shiftleft", lit(1).cast("long"), last_day - day_index)
        mask = bit_or(when(day_index.between(first_day, last_day), bit).otherwise(0))
        masks.append(lpad(F.bin(mask), width, "0"))
    bitmaps_df = (
        filter_not_null(history_df, "city_id")
        .groupBy("city_id")
        .agg(concat(*masks).alias("calendar"))
    )

    gaps = regexp_extract_all("calendar", lit("0+"), 0)
    first_gap_offset = nullif(instr("calendar", "0"), lit(0)) - 1
    return bitmaps_df.select(
        "city_id",
        regexp_count("calendar", lit("1")).alias("covered_days"),
        array_size(gaps).alias("gaps"),
        coalesce(length(array_max(gaps)), lit(0)).alias("longest_gap_days"),
        date_add(lit(period.start), first_gap_offset).alias("first_missing"),
    )


def reconcile_landing_and_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landing and raw by day: loaded, pending, unloadable and mismatched readings."""
    payloads_df = read_dataset(spark, data_dir, "landed_payloads")
    return reconcile(payloads_df, read_dataset(spark, data_dir, "raw_readings"))


def audit_raw_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, previously loaded and late-arriving readings for each raw load."""
    return audit_loads(read_dataset(spark, data_dir, "raw_readings"))


def history_coverage(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Report each city's coverage of the period; sparse history makes reports unreliable."""
    return compute_coverage(read_dataset(spark, data_dir, "forecast_history"), period)
