"""Streaming aggregates: daily means per city, and each country's extremes over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_seconds, window

from skyledger.functions import exact
from skyledger.functions.times import DAY, HOUR, time_bucket, timestamp_to_utc_date
from skyledger.functions.weather import is_plausible_temp, is_rain
from skyledger.operators.ranking import highest, lowest
from skyledger.operators.readings import with_utc_date, filter_not_null
from skyledger.runtime import new_work_path
from skyledger.sources.datasets import stream_dataset
from skyledger.streaming.running import MergedTable


class DailyMeans(MergedTable):
    """Row count, rain row count and exact mean temperature and humidity per `name` and `date`.

    The stream must have `name`, `date`, `temp`, `humidity` and `main`. Totals are stored and means
    are computed on read, so late-arriving rows have the same weight as on-time rows.
    """

    schema = f"""
        name STRING, date DATE, row_count BIGINT, rain_rows BIGINT,
        temp {exact.TOTAL_SCHEMA}, humidity {exact.TOTAL_SCHEMA}
    """
    _MEASURES = ("temp", "humidity")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_not_null(stream_df, "date").select(
            "name", "date", "main", *self._MEASURES
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("name", "date").agg(
            count("*").alias("row_count"),
            count_if(is_rain(col("main"))).alias("rain_rows"),
            *(exact.total(col(measure)).alias(measure) for measure in self._MEASURES),
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("name", "date").agg(
            F.sum("row_count").alias("row_count"),
            F.sum("rain_rows").alias("rain_rows"),
            *(exact.merge(col(measure)).alias(measure) for measure in self._MEASURES),
        )

    def read(self) -> DataFrame:
        means = (
            exact.mean(col(m), places=2).alias(f"daily_avg_{m}") for m in self._MEASURES
        )
        return self.table.read().select(
            "name", "date", "row_count", "rain_rows", *means
        )


class WindowExtremes(MergedTable):
    """Each country's hottest and coldest plausible reading in 24-hour windows sliding by 6 hours.

    The stream contains current-weather documents. Ties are broken by the smallest city id.
    """

    schema = """
        country STRING, window_start TIMESTAMP, max_temp DOUBLE, hottest_id BIGINT,
        min_temp DOUBLE, coldest_id BIGINT, date DATE
    """
    window_seconds = DAY
    slide_seconds = 6 * HOUR

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings_df = filter_not_null(with_utc_date(stream_df), "id").select(
            "sys.country", "id", "dt", "main.temp"
        )
        return readings_df.filter(is_plausible_temp(col("temp")))

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate per slide interval so that only the aggregates are copied into each window.
        slide_start = timestamp_seconds(
            time_bucket(col("dt"), self.slide_seconds) * self.slide_seconds
        )
        partials_df = self.combine(
            batch_df.select(
                "country",
                slide_start.alias("window_start"),
                *(col("temp").alias(name) for name in ("max_temp", "min_temp")),
                *(col("id").alias(name) for name in ("hottest_id", "coldest_id")),
            )
        )
        durations = (
            f"{seconds} seconds"
            for seconds in (self.window_seconds, self.slide_seconds)
        )
        windowed_df = partials_df.withColumn(
            "window", window("window_start", *durations)
        )
        return self.combine(windowed_df.withColumn("window_start", col("window.start")))

    def combine(self, partials_df: DataFrame) -> DataFrame:
        hottest = highest(col("max_temp"), col("hottest_id"))
        coldest = lowest(col("min_temp"), col("coldest_id"))
        extremes_df = partials_df.groupBy("country", "window_start").agg(
            hottest["value"].alias("max_temp"),
            hottest["name"].alias("hottest_id"),
            coldest["value"].alias("min_temp"),
            coldest["name"].alias("coldest_id"),
        )
        return extremes_df.withColumn(
            "date", timestamp_to_utc_date(col("window_start"))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("date")


def stream_daily_means(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Incrementally aggregate forecast history into daily temperature, humidity and rain per city."""
    history_df = stream_dataset(spark, data_dir, "forecast_history")
    table = DailyMeans(spark, path or new_work_path(spark, "daily_means"))
    return table.catch_up(with_utc_date(history_df)).read()


def stream_hottest_last_24_hours(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Track each country's hottest and coldest reading over sliding 24-hour windows."""
    table = WindowExtremes(spark, path or new_work_path(spark, "window_extremes"))
    return table.catch_up(stream_dataset(spark, data_dir, "landed_payloads")).read()
