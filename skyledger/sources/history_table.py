"""The forecast history table, written by the collection job and read by the reports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from skyledger.functions.times import utc_date
from skyledger.schemas import (
    COLLECTED_FORECASTS_SCHEMA,
    FORECAST_HISTORY_SCHEMA,
    FORECAST_HISTORY_COLUMNS,
)
from skyledger.sources import files
from skyledger.sources.tables import DailyLog


class ForecastHistory(DailyLog):
    """The 33 flat forecast columns plus each row's position in its reply (null for migrated rows).

    Partitioned by `slot_day`, the slot's UTC date, so that reports can prune to their date range.
    """

    ROW_KEY = ("reply_id", "slot_position", "position")

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        key_ddl = "reply_id BIGINT, slot_position INT, position INT"
        schema = f"{COLLECTED_FORECASTS_SCHEMA}, {key_ddl}, slot_day DATE"
        super().__init__(spark, path, schema, "slot_day", file_format)

    @staticmethod
    def filed(df: DataFrame) -> DataFrame:
        """Add the `slot_day` partition column, using `date.max` for slots without a timestamp."""
        return df.withColumn("slot_day", coalesce(utc_date(col("dt")), lit(date.max)))

    def holds_other_files(self) -> bool:
        """Return whether the table path has non-partition entries, such as legacy history files."""
        names = files.list_names(self.spark, self.path)
        return not all(name.startswith(f"{self.day_column}=") for name in names)

    def _keyed_rows(self, days: Iterable[Any]) -> DataFrame:
        # Migrated rows match no reply, and their null join keys would skew onto a single task.
        return self.read(days).filter(col("reply_id").isNotNull())


def read_history(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the forecast history for reporting, from either the partitioned or legacy layout."""
    history = ForecastHistory(spark, path, file_format)
    if history.holds_other_files() or not files.exists(spark, path):
        return spark.read.load(path, file_format, FORECAST_HISTORY_SCHEMA)
    rain = col("rain_3h")
    struct_columns = {
        "coord": when(coalesce("lon", "lat").isNotNull(), struct("lon", "lat")),
        "rain": when(rain.isNotNull(), struct(rain.alias("3h"))),
    }
    return (
        history.read()
        .withColumns(struct_columns)
        .select(*FORECAST_HISTORY_COLUMNS, "slot_day")
    )
