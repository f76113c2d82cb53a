"""Determine which locations are due for a refresh in the next ingestion run.

Current weather is refreshed daily and forecasts every five days. Staleness is based on each
location's latest valid reply rather than a fixed schedule, so failed locations are retried
immediately and no API quota is spent on fresh ones.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.defaults import COLLECTION_AS_OF
from skyledger.functions.times import as_utc
from skyledger.operators.replies import (
    CURRENT_FEED,
    FORECAST_FEED,
    Feed,
    union_feeds,
    parse_valid_documents,
)
from skyledger.sources.datasets import read_dataset

REFRESH_AFTER = {CURRENT_FEED: timedelta(days=1), FORECAST_FEED: timedelta(days=5)}


def get_due_locations(
    locations: DataFrame, replies: DataFrame, feed: Feed, as_of: datetime
) -> DataFrame:
    """Return the `locations` to fetch because their `feed` data is stale or missing at `as_of`.

    `last_served_at` is the fetch time of the latest valid reply, or null if there is none.
    """
    as_of = as_utc(as_of)
    documents = parse_valid_documents(replies.filter(col("fetched_at") <= as_of), feed)
    latest_fetches = documents.groupBy("location_id").agg(
        F.max("fetched_at").alias("last_served_at")
    )
    last_served_at = col("last_served_at")
    is_stale = last_served_at.isNull() | (last_served_at <= as_of - REFRESH_AFTER[feed])
    return locations.join(latest_fetches, "location_id", "left").filter(is_stale)


def locations_due(
    spark: SparkSession, data_dir: str, as_of: datetime = COLLECTION_AS_OF
) -> DataFrame:
    """Return the locations due for a daily current-weather refresh or five-day forecast refresh."""
    locations = read_dataset(spark, data_dir, "locations")
    due_by_feed = {
        feed: get_due_locations(
            locations, read_dataset(spark, data_dir, feed.dataset), feed, as_of
        )
        for feed in REFRESH_AFTER
    }
    return union_feeds(due_by_feed).select("feed", *locations.columns, "last_served_at")
