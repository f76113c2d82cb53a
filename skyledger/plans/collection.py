"""Ingestion jobs that store service replies for the listed locations.

Each job takes a DataFrame of replies, either recorded or from `sources.service.fetch_replies`.
Unusable replies go to a reject table without failing the job. Writes are idempotent: only rows
missing from their daily partition are appended, so a rerun adds no duplicates and a restart
completes an interrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.documents import ANY_OBJECT_SCHEMA
from skyledger.functions.times import format_partition_date, utc_text
from skyledger.operators.flatten import flatten_current, flatten_forecast
from skyledger.operators.joins import join_lookup
from skyledger.operators.replies import (
    CURRENT_FEED,
    FORECAST_FEED,
    Feed,
    extract_documents,
    filter_listed_locations,
    parse_replies,
    parse_replies_for_cache,
    parse_valid_documents,
    deduplicate_replies,
)
from skyledger.runtime import cached, run_concurrently, new_work_path
from skyledger.schemas import COLLECTED_FORECAST_COLUMNS
from skyledger.sources.datasets import read_dataset
from skyledger.sources.history_table import ForecastHistory
from skyledger.sources.landing import LandingFolder
from skyledger.sources.rejects import RejectTable
from skyledger.sources.tables import DailyLog

# Columns of the daily history table, which stores `dt` as a UTC string.
DAILY_HISTORY_COLUMNS = tuple("""
    fetched_at id name country dt timezone cod lon lat temp temp_max temp_min main_feels_like
    humidity pressure clouds visibility sys_id sunrise sunset deg speed main icon weather_id
    """.split())


def get_reject_table(spark: SparkSession, path: str) -> RejectTable:
    """Return the reject table for `path`, kept in a sibling directory so reads of `path` skip it."""
    return RejectTable(spark, f"{path.rstrip('/')}_rejects")


def _with_ingest_day(df: DataFrame) -> DataFrame:
    return df.withColumn("ingest_day", format_partition_date(col("fetched_at")))


def land_replies(
    locations: DataFrame, replies: DataFrame, landing_path: str
) -> LandingFolder:
    """Write HTTP 200 replies containing any JSON object to the landing zone and reject the rest."""
    spark = replies.sparkSession
    landing = LandingFolder(spark, landing_path)
    cities = locations.select("location_id", "city").distinct()
    matched_replies = join_lookup(deduplicate_replies(replies), cities, ["location_id"])
    with cached(
        parse_replies(matched_replies, ANY_OBJECT_SCHEMA).drop("document")
    ) as parsed:
        valid = parsed.filter(col("reason").isNull()).withColumnRenamed(
            "body", "payload"
        )
        run_concurrently(
            spark,
            lambda: landing.append_missing(_with_ingest_day(valid), ["reply_id"]),
            lambda: get_reject_table(spark, landing_path).record(
                parsed, CURRENT_FEED.name
            ),
        )
    return landing


def _append_history(
    locations: DataFrame,
    replies: DataFrame,
    history: DailyLog,
    feed: Feed,
    flatten: Callable[[DataFrame], DataFrame],
    row_key: Sequence[str],
) -> DailyLog:
    spark = replies.sparkSession
    matched_replies = filter_listed_locations(deduplicate_replies(replies), locations)
    with cached(parse_replies_for_cache(matched_replies, feed)) as parsed:
        flattened = flatten(extract_documents(parsed))
        run_concurrently(
            spark,
            lambda: history.append_missing(flattened, row_key),
            lambda: get_reject_table(spark, history.path).record(parsed, feed.name),
        )
    return history


def append_daily_history(
    locations: DataFrame, replies: DataFrame, path: str, file_format: str = "parquet"
) -> DailyLog:
    """Append one row per valid current-weather reply and condition to the daily history."""
    row_key = ("reply_id", "position")

    def flatten(documents: DataFrame) -> DataFrame:
        flattened = flatten_current(documents, DAILY_HISTORY_COLUMNS + row_key)
        return _with_ingest_day(flattened.withColumn("dt", utc_text(col("dt"))))

    schema = flatten(parse_valid_documents(replies, CURRENT_FEED)).schema
    history = DailyLog(replies.sparkSession, path, schema, "ingest_day", file_format)
    return _append_history(locations, replies, history, CURRENT_FEED, flatten, row_key)


def append_forecast_history(
    locations: DataFrame, replies: DataFrame, path: str, file_format: str = "parquet"
) -> DailyLog:
    """Append one row per valid forecast reply, slot and condition to the forecast history."""
    history = ForecastHistory(replies.sparkSession, path, file_format)
    if history.holds_other_files():
        raise ValueError(
            f"{path} is no collected history; migrate an old one to a new path first"
        )
    row_key = history.ROW_KEY

    def flatten(documents: DataFrame) -> DataFrame:
        return history.filed(
            flatten_forecast(documents, COLLECTED_FORECAST_COLUMNS + row_key)
        )

    return _append_history(locations, replies, history, FORECAST_FEED, flatten, row_key)


def _read_recorded_inputs(
    spark: SparkSession, data_dir: str, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "locations"), read_dataset(
        spark, data_dir, feed.dataset
    )


def collect_current_weather(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Land valid current-weather replies as JSON by day, log rejects and return the landed rows."""
    path = path or new_work_path(spark, "landing")
    landed = land_replies(
        *_read_recorded_inputs(spark, data_dir, CURRENT_FEED), path
    ).read()
    return landed.select("reply_id", "location_id", "city", "ingest_day", "payload")


def collect_daily_history(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Flatten the current-weather replies into the daily history table and return that table."""
    path = path or new_work_path(spark, "daily_history")
    history = append_daily_history(
        *_read_recorded_inputs(spark, data_dir, CURRENT_FEED), path, file_format
    )
    return history.read().select(*DAILY_HISTORY_COLUMNS)


def collect_forecast_history(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Append the forecast replies to the forecast history and return it without nested columns."""
    path = path or new_work_path(spark, "forecast_history")
    history = append_forecast_history(
        *_read_recorded_inputs(spark, data_dir, FORECAST_FEED), path, file_format
    )
    return history.read().select(*COLLECTED_FORECAST_COLUMNS)
