"""Per-city weather time series.

Readings are aggregated to daily grain before applying any window over a city's full history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_date,
    when,
)

from skyledger.defaults import REPORT_PERIOD
from skyledger.functions.times import HOUR, Period, time_bucket, week_start
from skyledger.operators.readings import (
    any_rain,
    group_by_city_and_day,
    compute_daily_mean_temperatures,
    distinct_readings,
    filter_not_null,
    get_plausible_temperatures,
    get_temperature_readings,
)
from skyledger.operators.sequences import with_recent
from skyledger.sources.datasets import read_dataset


def compute_rolling_summary(raw_df: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute metrics over the trailing `window_days` days for each city and date with readings."""
    daily_df = group_by_city_and_day(distinct_readings(raw_df, "temp", any_rain())).agg(
        F.sum("temp").alias("temp_sum"),
        count("temp").alias("temps"),
        F.min("temp").alias("low"),
        F.max("temp").alias("high"),
        F.max("rainy").alias("rainy"),
    )
    window = (
        Window.partitionBy("id")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_df.select(
        "id",
        "date",
        try_divide("temp_sum", "temps").alias("day_temp"),
        try_divide(F.sum("temp_sum").over(window), F.sum("temps").over(window)).alias(
            "mean_temp"
        ),
        F.min("low").over(window).alias("min_temp"),
        F.max("high").over(window).alias("max_temp"),
        count("*").over(window).alias("days_with_data"),
        count_if("rainy").over(window).alias("rainy_days"),
    )


def _group_consecutive_days(
    daily_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate runs of consecutive days (gaps and islands). Expects one row per key and `date`."""
    window = Window.partitionBy(*keys).orderBy("date")
    return (
        daily_df.withColumn("run", date_sub("date", row_number().over(window)))
        .groupBy(*keys, "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("spell_days"),
            *agg_exprs,
        )
        .drop("run")
    )


def find_rain_spells(raw_df: DataFrame) -> DataFrame:
    """Find runs of consecutive `wet` or `dry` days per city; a day without readings ends a run."""
    daily_df = group_by_city_and_day(filter_not_null(raw_df, "id", "dt")).agg(
        any_rain()
    )
    classified_df = daily_df.withColumn(
        "kind", when(col("rainy"), "wet").otherwise("dry")
    )
    spells_df = _group_consecutive_days(classified_df, ["id", "kind"])
    return spells_df.select("id", "first_date", "last_date", "kind", "spell_days")


def find_warm_spells(
    raw_df: DataFrame, period: Period, min_excess: float = 2, min_days: int = 3
) -> DataFrame:
    """Find runs of daily highs at least `min_excess` above the city's mean high for the period."""
    readings_df = get_plausible_temperatures(raw_df.filter(period.covers(col("dt"))))
    excess = col("high") - avg("high").over(Window.partitionBy("id"))
    daily_df = (
        group_by_city_and_day(readings_df)
        .agg(F.max("temp").alias("high"))
        .withColumn("excess", excess)
    )
    warm_days_df = daily_df.filter(F.round("excess", 6) >= min_excess)
    agg_exprs = (F.max("high").alias("peak_temp"), avg("excess").alias("mean_excess"))
    return _group_consecutive_days(warm_days_df, ["id"], *agg_exprs).filter(
        col("spell_days") >= min_days
    )


def compute_degree_days(raw_df: DataFrame, base_temp: float = 18) -> DataFrame:
    """Sum heating and cooling degree days per city and week, from daily means and `base_temp`."""
    daily_df = compute_daily_mean_temperatures(
        get_plausible_temperatures(raw_df.filter(col("dt") > 0))
    )
    temp_diff = col("temp") - base_temp
    return daily_df.groupBy("id", week_start(col("date")).alias("week_start")).agg(
        count("*").alias("days_with_data"),
        F.sum(greatest(-temp_diff, lit(0.0))).alias("heating"),
        F.sum(greatest(temp_diff, lit(0.0))).alias("cooling"),
    )


def interpolate_hourly_temperatures(
    raw_df: DataFrame, max_gap: int = 6 * HOUR
) -> DataFrame:
    """Resample each city's temperatures hourly, interpolating gaps of up to `max_gap` seconds.

    Each reading is exploded into the hours since the previous one, so no empty hours are generated.
    """
    previous = col("previous_temp")
    first_hour = time_bucket(coalesce(previous["dt"], col("dt") - 1), HOUR) + 1
    last_hour = time_bucket(col("dt"), HOUR)
    hourly_df = (
        with_recent(get_temperature_readings(raw_df), "id", ["temp"], max_gap)
        .filter(first_hour <= last_hour)
        .withColumn(
            "hour", explode(sequence(first_hour * HOUR, last_hour * HOUR, lit(HOUR)))
        )
    )
    is_interpolated = col("hour") < col("dt")
    fraction = (col("hour") - previous["dt"]) / (col("dt") - previous["dt"])
    interpolated_temp = previous["value"] + (col("temp") - previous["value"]) * fraction
    return hourly_df.select(
        "id",
        timestamp_seconds("hour").alias("ts"),
        when(is_interpolated, interpolated_temp).otherwise(col("temp")).alias("temp"),
        is_interpolated.alias("interpolated"),
    )


def fit_temperature_trends(
    raw_df: DataFrame, period: Period, min_days: int = 5
) -> DataFrame:
    """Fit an unweighted least-squares line to each city's daily mean temperatures."""
    daily_df = compute_daily_mean_temperatures(
        get_plausible_temperatures(raw_df.filter(period.covers(col("dt"))))
    )
    day_index = period.day_number(col("date"))
    trends_df = daily_df.groupBy("id").agg(
        count("*").alias("points"),
        regr_slope("temp", day_index).alias("slope_per_day"),
        regr_intercept("temp", day_index).alias("start_temp"),
    )
    return trends_df.filter(col("points") >= min_days)


def rolling_30_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 30-day temperature and rain metrics per city and date."""
    return compute_rolling_summary(read_dataset(spark, data_dir, "raw_readings"))


def wet_and_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive rainy days and of consecutive dry days for each city."""
    return find_rain_spells(read_dataset(spark, data_dir, "raw_readings"))


def warm_spells(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return runs of 3 or more days with highs at least 2 degrees above the city's mean high."""
    return find_warm_spells(read_dataset(spark, data_dir, "raw_readings"), period)


def weekly_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly heating and cooling degree days per city, a standard energy demand proxy."""
    return compute_degree_days(read_dataset(spark, data_dir, "raw_readings"))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's irregular readings to an hourly series for charts and comparisons."""
    return interpolate_hourly_temperatures(
        read_dataset(spark, data_dir, "raw_readings")
    )


def temperature_trend(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return each city's linear temperature trend over the period."""
    return fit_temperature_trends(read_dataset(spark, data_dir, "raw_readings"), period)
