"""Quality checks for raw readings: invalid values, missing values, outliers and stuck sensors."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, explode, split, when

from skyledger.functions import exact, weather
from skyledger.functions.times import DAY, HOUR, WEEK, time_bucket
from skyledger.operators.joins import join_lookup
from skyledger.operators.medians import compute_medians
from skyledger.operators.readings import distinct_readings, get_temperature_readings
from skyledger.operators.sequences import runs, with_recent
from skyledger.runtime import materialize, run_concurrently, new_work_path
from skyledger.sources.datasets import read_dataset
from skyledger.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Output tables and failed row counts per rule. Each input row is in exactly one table."""

    passed: SnapshotTable
    quarantine: SnapshotTable
    rows_per_rule: dict[str, int]


def _is_out_of_range(col_name: str, limits: tuple[int, int]) -> Column:
    return ~col(col_name).between(*limits)


def get_quality_rules() -> dict[str, Column]:
    """Return a predicate per quality rule: true marks a violation, while false and null pass."""
    invalid_temp, invalid_min, invalid_max = (
        _is_out_of_range(n, weather.TEMP_LIMITS)
        for n in ("temp", "temp_min", "temp_max")
    )
    return {
        "no_city": col("id").isNull(),
        "no_time": col("dt").isNull() | (col("dt") <= 0),
        "no_temp": col("temp").isNull(),
        "temp_range": invalid_temp | invalid_min | invalid_max,
        "min_above_max": col("temp_min") > col("temp_max"),
        "humidity_range": _is_out_of_range("humidity", weather.HUMIDITY_LIMITS),
        "pressure_range": _is_out_of_range("pressure", weather.PRESSURE_LIMITS),
        "wind_range": (col("speed") < 0)
        | _is_out_of_range("deg", weather.DIRECTION_LIMITS),
    }


def failed_rules() -> Column:
    """Return the comma-separated names of the quality rules a row fails; empty for a valid row."""
    return concat_ws(
        ",",
        *(when(is_violated, name) for name, is_violated in get_quality_rules().items()),
    )


def validate(raw_df: DataFrame, output_dir: str) -> ValidationResult:
    """Write valid rows to `passed` and invalid rows, with their `failed_rules`, to `quarantine`."""
    spark = raw_df.sparkSession
    violations = failed_rules()
    passed_table, quarantine_table = (
        SnapshotTable(spark, f"{output_dir}/{n}") for n in ("passed", "quarantine")
    )
    run_concurrently(
        spark,
        lambda: passed_table.replace(raw_df.filter(violations == "")),
        lambda: quarantine_table.replace(
            raw_df.filter(violations != "").withColumn("failed_rules", violations)
        ),
    )
    violations_df = quarantine_table.read().select(
        explode(split("failed_rules", ",")).alias("rule")
    )
    rows_per_rule = dict.fromkeys(get_quality_rules(), 0) | dict(
        violations_df.groupBy("rule").count().collect()
    )
    log.info("quarantined rows per rule: %s", rows_per_rule)
    return ValidationResult(passed_table, quarantine_table, rows_per_rule)


def forward_fill(raw_df: DataFrame, max_age_seconds: int = DAY) -> DataFrame:
    """Forward-fill null measures with the city's last observed values within `max_age_seconds`.

    `filled` counts the imputed values in each row. Imputed values are never used to fill others.
    """
    measures = ("temp", "humidity", "pressure")
    readings_df = with_recent(
        distinct_readings(raw_df, *measures), "id", measures, max_age_seconds
    )
    filled_count = sum(
        (col(name).isNull() & col(f"previous_{name}").isNotNull()).cast("int")
        for name in measures
    )
    filled_cols = (
        coalesce(name, f"previous_{name}.value").alias(name) for name in measures
    )
    return readings_df.select("id", "dt", *filled_cols, filled_count.alias("filled"))


def find_outliers(
    raw_df: DataFrame, threshold: int = 5, min_readings: int = 10
) -> DataFrame:
    """Find readings over `threshold` median absolute deviations (MAD) from their city's median.

    Unlike mean and standard deviation, median and MAD are robust to a -999 or a kelvin value.
    """
    readings_df = materialize(get_temperature_readings(raw_df))
    histogram_df = materialize(readings_df.groupBy("id", "temp").count())
    medians_df = compute_medians(histogram_df, ["id"], "temp").filter(
        col("size") >= min_readings
    )
    medians_df = materialize(
        medians_df.select("id", col("median").alias("median_temp"))
    )
    deviation = F.abs(exact.difference(col("temp"), col("median_temp")))
    deviations_df = join_lookup(histogram_df, medians_df, ["id"]).withColumn(
        "deviation", deviation
    )
    mad_df = compute_medians(deviations_df, ["id"], "deviation").select(
        "id", col("median").alias("mad")
    )
    joined_df = join_lookup(
        readings_df, medians_df.join(mad_df.filter(col("mad") > 0), "id"), ["id"]
    )
    outliers_df = joined_df.filter(deviation > exact.multiply(col("mad"), threshold))
    return outliers_df.select("id", "dt", "temp", "median_temp", "mad")


def find_constant_runs(
    raw_df: DataFrame, min_readings: int = 6, min_seconds: int = 3 * HOUR
) -> DataFrame:
    """Find runs of consecutive identical temperatures that meet the minimum count and duration."""
    week_bucket = time_bucket(col("dt"), WEEK)
    runs_df = runs(
        get_temperature_readings(raw_df),
        ["id"],
        ["dt"],
        week_bucket,
        ["temp"],
        min_length=min_readings,
    )
    return runs_df.filter(col("last_dt") - col("first_dt") >= min_seconds).select(
        "id", "first_dt", "last_dt", col("length").alias("readings"), "temp"
    )


def validate_readings(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Validate and store the raw rows, returning the quarantined ones with their failed rules."""
    raw_df = read_dataset(spark, data_dir, "raw_readings")
    quarantined_df = validate(
        raw_df, path or new_work_path(spark, "validation")
    ).quarantine.read()
    return quarantined_df.select(
        "id", "dt", "weather_id", "loaded_at", "temp", "failed_rules"
    )


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each missing measure from the city's last known value within the past day."""
    return forward_fill(read_dataset(spark, data_dir, "raw_readings"))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's temperature outliers, based on median absolute deviation."""
    return find_outliers(read_dataset(spark, data_dir, "raw_readings"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a city repeatedly reports an identical temperature."""
    return find_constant_runs(read_dataset(spark, data_dir, "raw_readings"))
