"""Streaming tables for the latest readings, the latest forecasts and deduplicated readings."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.flatten import flatten_slots
from skyledger.operators.ranking import get_max_row_per_key
from skyledger.operators.readings import with_utc_date, filter_not_null
from skyledger.operators.replies import (
    CURRENT_FEED,
    FORECAST_FEED,
    Feed,
    extract_documents,
    parse_replies_for_cache,
)
from skyledger.runtime import cached, new_work_path
from skyledger.sources.datasets import stream_dataset
from skyledger.sources.rejects import RejectTable
from skyledger.sources.tables import DailyLog
from skyledger.streaming.running import MergedTable, Stamp, finish, resumable


class ReplyUpsertTable(MergedTable):
    """A table upserted from API responses. Invalid responses are written to `rejects`."""

    feed: ClassVar[Feed]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.rejects = RejectTable(spark, f"{self.path}/rejects")

    @abstractmethod
    def entries(self, documents_df: DataFrame) -> DataFrame:
        """Convert parsed documents to candidate rows matching the table schema."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_replies_for_cache(stream_df, self.feed)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return self.combine(self.entries(extract_documents(batch_df)))

    def apply(self, batch_df: DataFrame, batch_metadata: Stamp) -> None:
        with cached(batch_df):
            self.rejects.record(batch_df, self.feed.name)
            super().apply(batch_df, batch_metadata)


class LatestReadings(ReplyUpsertTable):
    """The latest reading per city by event time. Late arrivals never overwrite newer readings.

    The table is hash-partitioned into `buckets` by city; a batch rewrites only affected buckets.
    """

    feed = CURRENT_FEED
    day_column = "bucket"
    buckets = 32
    schema = """
        id BIGINT, dt BIGINT, reply_id BIGINT, name STRING, temp DOUBLE, humidity INT,
        main_weather STRING, fetched_at TIMESTAMP, bucket INT
    """

    def entries(self, documents_df: DataFrame) -> DataFrame:
        main_weather = get("weather", 0)["main"].alias("main_weather")
        readings_df = filter_not_null(documents_df, "id", "dt").select(
            "id",
            "dt",
            "reply_id",
            "name",
            "main.temp",
            "main.humidity",
            main_weather,
            "fetched_at",
        )
        return readings_df.withColumn("bucket", pmod(F.hash("id"), lit(self.buckets)))

    def combine(self, df: DataFrame) -> DataFrame:
        return get_max_row_per_key(df, ["id"], ["dt", "fetched_at", "reply_id"])

    def read(self) -> DataFrame:
        return self.table.read().drop("fetched_at", "bucket")


class LatestForecast(ReplyUpsertTable):
    """The latest forecast per city and slot. Slots missing from a newer response are retained."""

    feed = FORECAST_FEED
    schema = """
        city_id BIGINT, dt BIGINT, issued_at TIMESTAMP, temp DOUBLE, humidity INT, pop DOUBLE,
        rain_3h DOUBLE, reply_id BIGINT, precedence INT, date DATE
    """
    _SHOWN = ("city_id", "dt", "issued_at", "temp", "humidity", "pop", "rain_3h")

    def entries(self, documents_df: DataFrame) -> DataFrame:
        slots_df = flatten_slots(
            documents_df, (*self._SHOWN, "reply_id", "slot_position")
        )
        # If a response contains duplicate slots, the first occurrence takes precedence.
        ranked_df = slots_df.withColumn("precedence", -col("slot_position")).drop(
            "slot_position"
        )
        return filter_not_null(with_utc_date(ranked_df), "city_id")

    def combine(self, df: DataFrame) -> DataFrame:
        return get_max_row_per_key(
            df, ["city_id", "dt"], ["issued_at", "reply_id", "precedence"]
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*self._SHOWN)


class DistinctReadings:
    """An append-only table of deduplicated readings. A revised reading is stored as a new row.

    Each batch is deduplicated against the date partitions it touches, so there is no unbounded
    streaming state and no limit on how late a duplicate may arrive. Batch replays are idempotent.
    """

    _SCHEMA = "id BIGINT, dt BIGINT, temp DOUBLE, humidity INT, pressure INT, date DATE"

    def __init__(self, spark: SparkSession, path: str):
        self.log = DailyLog(spark, path, self._SCHEMA, "date")

    def follow(
        self, payloads_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that appends new readings from a stream of current-weather documents."""
        readings_df = payloads_df.select(
            "id", "dt", "main.temp", "main.humidity", "main.pressure"
        )
        writer = resumable(
            filter_not_null(with_utc_date(readings_df), "id"),
            self.log.path,
            trigger_interval,
        )
        return writer.foreachBatch(self._append_new).start()

    def catch_up(self, payloads_df: DataFrame) -> Self:
        """Process all available input, then stop."""
        finish(self.follow(payloads_df))
        return self

    def read(self) -> DataFrame:
        """Return all readings written so far."""
        return self.log.read().drop("date")

    def _append_new(self, batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.distinct()) as readings_df:
            self.log.append_missing(readings_df, readings_df.columns)


def stream_current_board(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert streaming API responses into a table of the latest reading per city."""
    table = LatestReadings(spark, path or new_work_path(spark, "current_board"))
    return table.catch_up(stream_dataset(spark, data_dir, CURRENT_FEED.dataset)).read()


def stream_latest_forecast(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert streaming API responses into a table of the latest forecast per city and slot."""
    table = LatestForecast(spark, path or new_work_path(spark, "latest_forecast"))
    return table.catch_up(stream_dataset(spark, data_dir, FORECAST_FEED.dataset)).read()


def stream_distinct_readings(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Deduplicate landed readings across repeated fetches and redeliveries."""
    table = DistinctReadings(spark, path or new_work_path(spark, "distinct_readings"))
    return table.catch_up(stream_dataset(spark, data_dir, "landed_payloads")).read()
