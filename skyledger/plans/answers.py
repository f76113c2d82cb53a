"""Fetch current weather and forecasts for every listed location and publish serving tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from skyledger.defaults import SERVICE_AS_OF
from skyledger.functions.times import DAY, as_utc, utc_text
from skyledger.operators.flatten import flatten_current, flatten_forecast
from skyledger.operators.replies import (
    CURRENT_FEED,
    FEEDS,
    FORECAST_FEED,
    extract_documents,
    parse_replies_for_cache,
    union_feeds,
)
from skyledger.runtime import cached, materialize, run_concurrently, new_work_path
from skyledger.schemas import REPLIES_SCHEMA
from skyledger.sources.datasets import read_dataset
from skyledger.sources.rejects import RejectTable
from skyledger.sources.replay import RecordedService
from skyledger.sources.service import FetchPolicy, Service, fetch_attempts
from skyledger.sources.snapshots import SnapshotTable

# Replays allow a much higher request rate than the live service and need no retry delay.
REPLAY_POLICY = FetchPolicy(
    requests_per_minute=120_000, connections=4, retry_delay_seconds=0
)

# Bodies are validated against the full schema, but only the fields needed for serving are cached.
_PARSED_FEEDS_SCHEMA = f"""
    feed STRING, {REPLIES_SCHEMA}, attempt INT, is_last BOOLEAN, reason STRING,
    {CURRENT_FEED.name} STRUCT<
        name STRING, dt BIGINT, main STRUCT<temp DOUBLE, temp_max DOUBLE, temp_min DOUBLE>,
        weather ARRAY<STRUCT<main STRING>>>,
    {FORECAST_FEED.name} STRUCT<
        city STRUCT<name STRING>,
        list ARRAY<STRUCT<dt BIGINT, main STRUCT<temp DOUBLE>, weather ARRAY<STRUCT<main STRING>>>>>
"""


def _parse_feeds(replies: DataFrame) -> DataFrame:
    """Apply `parse_replies_for_cache` to both feeds in one pass.

    Each parsed document is stored in the column named after its feed.
    """
    df = replies.withColumn("reason", lit(None).cast("string"))
    backup_names = {"body": "earlier_body", "reason": "earlier_reason"}
    for feed in FEEDS:
        # Parse only this feed's bodies and leave the other rows unchanged.
        in_feed = col("feed") == feed.name
        df = df.withColumnsRenamed(backup_names).withColumn(
            "body", when(in_feed, col(backup_names["body"]))
        )
        df = parse_replies_for_cache(df, feed).withColumnRenamed("document", feed.name)
        merged = {
            name: when(in_feed, col(name)).otherwise(col(backup_names[name]))
            for name in backup_names
        }
        df = df.withColumns(merged).drop(*backup_names.values())
    return df.to(StructType.fromDDL(_PARSED_FEEDS_SCHEMA))


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("dt", utc_text(col("dt"))).withColumnRenamed("dt", "date")


def _conditions(documents: DataFrame) -> DataFrame:
    columns = ["location_id", "name", "dt", "temp", "temp_max", "temp_min", "main"]
    return _with_date(flatten_current(documents, columns))


def _get_upcoming_slots(documents: DataFrame, as_of: datetime, days: int) -> DataFrame:
    start = as_utc(as_of).timestamp()
    slots = flatten_forecast(documents, ["location_id", "name", "dt", "temp", "main"])
    return _with_date(slots.filter(col("dt").between(start, start + days * DAY)))


class WeatherServingTables:
    """Two serving tables in one directory, registered as `<prefix>_current` and `<prefix>_forecast`.

    The directory also holds each run's `replies` and a `rejects` table of failed or invalid ones.
    """

    def __init__(self, spark: SparkSession, base_path: str, prefix: str = "service"):
        self.spark = spark
        self.folder = base_path.rstrip("/")
        self.prefix = prefix
        self.tables = {
            feed: SnapshotTable(spark, f"{self.folder}/{feed.name}") for feed in FEEDS
        }
        self.rejects = RejectTable(spark, f"{self.folder}/rejects")

    def refresh(
        self,
        locations: DataFrame,
        service: Service,
        policy: FetchPolicy,
        as_of: datetime,
        days: int = 7,
    ) -> DataFrame:
        """Fetch both feeds for each location under a shared rate limit and overwrite both tables.

        The forecast covers slots from `as_of` to `days` days later, inclusive. Returns the rows of
        both tables with their `attempts` and final `status`. A location and feed with no data gets
        a single row with nulls from `name` onward. An interrupted run resumes from its stored
        replies.
        """
        # The forecast table is published last, so its version equals the number of completed runs.
        run_number = self.tables[FORECAST_FEED].version().number + 1
        replies = fetch_attempts(
            locations, service, f"{self.folder}/replies/{run_number:06d}", policy
        )

        with cached(_parse_feeds(replies)) as parsed:
            # Populate the cache first so that the two concurrent writes do not both compute it.
            columns = "location_id", "feed", col("attempt").alias("attempts"), "status"
            final_attempts = materialize(parsed.filter("is_last").select(*columns))
            current, forecast = (
                extract_documents(parsed.withColumnRenamed(feed.name, "document"))
                for feed in (CURRENT_FEED, FORECAST_FEED)
            )
            run_concurrently(
                self.spark,
                lambda: self.rejects.record(parsed),
                lambda: self.tables[CURRENT_FEED].replace(_conditions(current)),
            )
            self.tables[FORECAST_FEED].replace(
                _get_upcoming_slots(forecast, as_of, days)
            )
        self.register()
        return final_attempts.join(self.read(), ["location_id", "feed"], "left")

    def register(self) -> None:
        """Register both tables for SQL access. Without a metastore, each application must do so."""
        for feed, table in self.tables.items():
            table.register(f"{self.prefix}_{feed.name}")

    def read(self) -> DataFrame:
        """Union both tables, tagged by `feed`. Forecast rows have null `temp_max` and `temp_min`."""
        null_columns = dict.fromkeys(("temp_max", "temp_min"), lit(None).cast("double"))
        forecast = self.tables[FORECAST_FEED].read().withColumns(null_columns)
        return union_feeds(
            {CURRENT_FEED: self.tables[CURRENT_FEED].read(), FORECAST_FEED: forecast}
        )


def answer_from_service(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SERVICE_AS_OF,
    days: int = 7,
    path: str | None = None,
) -> DataFrame:
    """Fetch and store each location's current weather and forecast from the recorded service."""
    service = RecordedService.of_folder(spark, data_dir)
    serving_tables = WeatherServingTables(
        spark, path or new_work_path(spark, "answers")
    )
    locations = read_dataset(spark, data_dir, "locations")
    return serving_tables.refresh(locations, service, REPLAY_POLICY, as_of, days)
