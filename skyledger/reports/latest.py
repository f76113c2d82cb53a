"""Current conditions and upcoming forecast reports, from each listed location's latest reply."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, struct, transform

from skyledger.defaults import FORECAST_AS_OF
from skyledger.functions.times import DAY, as_utc, utc_text
from skyledger.operators.flatten import flatten_current
from skyledger.operators.ranking import get_max_row_per_key
from skyledger.operators.replies import (
    CURRENT_FEED,
    FORECAST_FEED,
    filter_listed_locations,
    parse_valid_documents,
)
from skyledger.runtime import new_work_path
from skyledger.sources.datasets import read_dataset
from skyledger.sources.snapshots import SnapshotTable


def _get_latest_per_location(
    documents: DataFrame, locations: DataFrame, *fields: str | Column
) -> DataFrame:
    """Return the latest document per listed location, projected to its keys and `fields`.

    Each task shuffles only one document per location.
    """
    projected = documents.select("location_id", "fetched_at", "reply_id", *fields)
    latest = get_max_row_per_key(projected, ["location_id"], ["fetched_at", "reply_id"])
    return filter_listed_locations(latest, locations)


def get_current_conditions(locations: DataFrame, replies: DataFrame) -> DataFrame:
    """Return temperatures from each location's latest valid reply, one row per condition."""
    documents = parse_valid_documents(replies, CURRENT_FEED)
    latest = _get_latest_per_location(
        documents, locations, "name", "dt", "main", "weather"
    )
    columns = ["location_id", "name", "dt", "temp", "temp_max", "temp_min", "main"]
    return flatten_current(latest, columns).withColumn("dt", utc_text(col("dt")))


def get_upcoming_forecast(
    locations: DataFrame, replies: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Return forecast slots from `as_of` to `days` days later, inclusive, one row per condition.

    Uses each location's latest valid reply fetched at or before `as_of`.
    """
    as_of = as_utc(as_of)
    start_epoch = as_of.timestamp()
    upcoming = F.filter(
        "list", lambda slot: slot["dt"].between(start_epoch, start_epoch + days * DAY)
    )
    slots = transform(
        upcoming,
        lambda slot: struct(
            slot["dt"].alias("dt"),
            slot["main"]["temp"].alias("temp"),
            slot["weather"]["main"].alias("labels"),
        ),
    )
    documents = parse_valid_documents(
        replies.filter(col("fetched_at") <= as_of), FORECAST_FEED
    )
    latest = _get_latest_per_location(
        documents, locations, "city.name", slots.alias("slots")
    )
    return latest.select("location_id", "name", inline("slots")).select(
        "location_id",
        "name",
        "temp",
        explode("labels").alias("main"),
        utc_text(col("dt")).alias("date"),
    )


def _store_as_sql_table(df: DataFrame, table_name: str, path: str | None) -> DataFrame:
    spark = df.sparkSession
    return (
        SnapshotTable(spark, path or new_work_path(spark, table_name))
        .replace(df)
        .register(table_name)
    )


def current_conditions(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Save each listed location's current temperature and condition as a SQL table."""
    locations = read_dataset(spark, data_dir, "locations")
    report = get_current_conditions(
        locations, read_dataset(spark, data_dir, CURRENT_FEED.dataset)
    )
    return _store_as_sql_table(report, "current_conditions", path)


def upcoming_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = FORECAST_AS_OF,
    days: int = 7,
    path: str | None = None,
) -> DataFrame:
    """Save the upcoming forecast for all listed locations as a SQL table and return it sorted."""
    locations = read_dataset(spark, data_dir, "locations")
    report = get_upcoming_forecast(
        locations, read_dataset(spark, data_dir, FORECAST_FEED.dataset), as_of, days
    )
    return _store_as_sql_table(report, "upcoming_forecast", path).orderBy(
        "name", "date"
    )
