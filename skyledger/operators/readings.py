"""Deduplicate the layers that have no unique key to one row per reading or forecast.

The raw table and the forecast history contain one row per weather condition and per reload. Most
analyses count each reading once and resolve conflicting values by taking the maximum, which is
independent of row order. These are hash aggregates, so duplicates are merged before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from skyledger.functions.times import utc_date
from skyledger.functions.weather import is_plausible_temp, is_rain

READING_KEY = ("id", "dt")
FORECAST_KEY = ("city_id", "issued_at", "dt")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, using filters that support predicate pushdown."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def with_utc_date(df: DataFrame) -> DataFrame:
    """Add `date`, the UTC date of `dt`, and drop rows where either is null."""
    return filter_not_null(df.withColumn("date", utc_date(col("dt"))), "dt", "date")


def any_rain() -> Column:
    """Return the aggregate `rainy`, which is true if any row has a rain condition."""
    return F.max(is_rain(col("main"))).alias("rainy")


def _aggregate_by_key(
    df: DataFrame, key: Sequence[str], measures: Sequence[str | Column]
) -> DataFrame:
    aggregates = [F.max(m).alias(m) if isinstance(m, str) else m for m in measures]
    return filter_not_null(df, *key).groupBy(*key).agg(*aggregates)


def distinct_readings(raw: DataFrame, *measures: str | Column) -> DataFrame:
    """Return one row per non-null (`id`, `dt`).

    Each measure is either an aggregate expression or the name of a column to aggregate with `max`.
    """
    return _aggregate_by_key(raw, READING_KEY, measures)


def deduplicate_forecasts(history: DataFrame, *measures: str | Column) -> DataFrame:
    """Return one row per non-null (`city_id`, `issued_at`, `dt`).

    See `distinct_readings` for how `measures` are aggregated.
    """
    return _aggregate_by_key(history, FORECAST_KEY, measures)


def get_temperature_readings(raw: DataFrame) -> DataFrame:
    """Return `id`, `dt` and `temp` for each reading with a temperature, plausible or not."""
    return distinct_readings(filter_not_null(raw, "temp"), "temp")


def get_plausible_temperatures(raw: DataFrame, *measures: str | Column) -> DataFrame:
    """Return the deduplicated readings with a physically plausible temperature."""
    return distinct_readings(raw, "temp", *measures).filter(
        is_plausible_temp(col("temp"))
    )


def group_by_city_and_day(readings: DataFrame) -> GroupedData:
    """Group readings by `id` and `date`, the UTC date of `dt`."""
    return readings.groupBy("id", utc_date(col("dt")).alias("date"))


def compute_daily_mean_temperatures(readings: DataFrame) -> DataFrame:
    """Compute the mean `temp` per city and UTC `date`."""
    return group_by_city_and_day(readings).agg(avg("temp").alias("temp"))
