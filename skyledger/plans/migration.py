"""Migrate forecast history from the legacy nested schema to the collection job's table."""

from __future__ import annotations

import logging
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from skyledger.operators.replies import FORECAST_FEED
from skyledger.plans.collection import append_forecast_history
from skyledger.runtime import run_concurrently, new_work_path
from skyledger.schemas import COLLECTED_FORECAST_COLUMNS
from skyledger.sources.datasets import read_dataset
from skyledger.sources.history_table import ForecastHistory

log = logging.getLogger(__name__)

# Maps each day to its row count and sum of row hashes.
DailyChecksums = dict[date, tuple[int, Decimal]]


class MigrationMismatchError(ValueError):
    """Raised when the migrated rows do not match the legacy table."""


def _compute_daily_checksums(df: DataFrame) -> DailyChecksums:
    """Compute checksums in one scan, shuffling and collecting only one small row per day."""
    # xxhash64 skips nulls, so without the flags a value could shift columns undetected.
    null_flags = (isnull(name) for name in COLLECTED_FORECAST_COLUMNS)
    row_hash = xxhash64(*COLLECTED_FORECAST_COLUMNS, *null_flags).cast("decimal(28,0)")
    checksums_df = df.groupBy("slot_day").agg(F.count("*"), F.sum(row_hash))
    return {day: (count, hash_sum) for day, count, hash_sum in checksums_df.collect()}


def _find_mismatched_days(left: DailyChecksums, right: DailyChecksums) -> list[date]:
    return sorted({day for day, _ in left.items() ^ right.items()})


def _to_collected_schema(legacy_df: DataFrame, history: ForecastHistory) -> DataFrame:
    flattened_df = legacy_df.select("*", "coord.*", col("rain.3h").alias("rain_3h"))
    null_keys = {
        name: lit(None).cast(history.schema[name].dataType) for name in history.ROW_KEY
    }
    return (
        history.filed(flattened_df).withColumns(null_keys).select(history.schema.names)
    )


def migrate_history(
    legacy_df: DataFrame, path: str, file_format: str = "parquet"
) -> ForecastHistory:
    """Copy `legacy_df`, including duplicates, into the history at `path` and verify the result.

    The legacy table is not modified. Its rows have no key, so a rerun reconciles the tables by day
    and appends only the missing occurrences of each row. Rows collected since are unaffected.
    Raises `MigrationMismatchError` if the legacy and migrated rows differ in count or content.
    """
    spark = legacy_df.sparkSession
    history = ForecastHistory(spark, path, file_format)
    if history.holds_other_files():
        raise ValueError(
            f"{path} holds something other than a collected forecast history"
        )
    if history.day_column in legacy_df.columns:
        raise ValueError(
            "the old table is a collected history, whose replies would be taken again"
        )
    source_df = _to_collected_schema(legacy_df, history)

    def read_migrated(days: list[date] | None = None) -> DataFrame:
        return history.read(days).filter(col("reply_id").isNull())

    expected, actual = run_concurrently(
        spark,
        lambda: _compute_daily_checksums(source_df),
        lambda: _compute_daily_checksums(read_migrated()),
    )
    if days := _find_mismatched_days(expected, actual):
        missing_df = source_df.filter(col("slot_day").isin(days))
        if actual.keys() & set(days):
            if not read_migrated(days).exceptAll(missing_df).isEmpty():
                raise MigrationMismatchError(
                    f"{path} holds migrated rows that the old table lacks"
                )
            missing_df = missing_df.exceptAll(read_migrated(days))
        history.append(missing_df)
        if days := _find_mismatched_days(
            expected, _compute_daily_checksums(read_migrated())
        ):
            raise MigrationMismatchError(
                f"the moved rows differ on {', '.join(map(str, days))}"
            )
    log.info(
        "verified %d moved rows in %s",
        sum(count for count, _ in expected.values()),
        path,
    )
    return history


def migrate_forecast_history(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    file_format: str = "orc",
) -> DataFrame:
    """Migrate the legacy forecast history, then append newly collected forecasts to the table."""
    path = path or new_work_path(spark, "migrated_history")
    migrate_history(
        read_dataset(spark, data_dir, "forecast_history"), path, file_format
    )
    inputs = (
        read_dataset(spark, data_dir, name)
        for name in ("locations", FORECAST_FEED.dataset)
    )
    columns = (
        "issued_at city_id name lon lat dt dt_txt temp rain_3h weather_id main".split()
    )
    return append_forecast_history(*inputs, path, file_format).read().select(columns)
