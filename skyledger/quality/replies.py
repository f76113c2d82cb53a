"""Ingestion health checks: quarantine unusable replies and track locations with no data."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    when,
)

from skyledger.functions.times import timestamp_to_utc_date
from skyledger.operators.replies import (
    FEEDS,
    FORECAST_FEED,
    HTTP_OK,
    Feed,
    parse_replies,
    union_feeds,
)
from skyledger.runtime import cached, new_work_path
from skyledger.sources.datasets import read_dataset
from skyledger.sources.rejects import RejectTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineResult:
    """The reject table and the counts of distinct accepted and rejected replies per feed."""

    rejects: RejectTable
    accepted: dict[str, int]
    rejected: dict[str, int]


def read_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read the recorded replies of both feeds."""
    return {feed: read_dataset(spark, data_dir, feed.dataset) for feed in FEEDS}


def _has_conditions(feed: Feed) -> Column:
    if feed == FORECAST_FEED:
        return exists("document.list", lambda slot: array_size(slot["weather"]) > 0)
    return array_size("document.weather") > 0


def _classify_replies(replies_df: DataFrame, feed: Feed) -> DataFrame:
    """Add a reject `reason` and null out accepted bodies, so only rejected bodies are shuffled."""
    no_conditions_reason = when(
        ~_has_conditions(feed).eqNullSafe(True), "no_conditions"
    )
    classified_df = parse_replies(replies_df, feed.layout).withColumn(
        "reason", coalesce("reason", no_conditions_reason)
    )
    rejected_body = when(col("reason").isNotNull(), col("body"))
    return classified_df.withColumn("body", rejected_body).drop("document")


def quarantine_replies(
    replies_by_feed: Mapping[Feed, DataFrame], path: str
) -> QuarantineResult:
    """Write each reply that would yield no rows to the reject table at `path`, with its reason."""
    classified_df = union_feeds(
        {feed: _classify_replies(df, feed) for feed, df in replies_by_feed.items()}
    )
    reject_table = RejectTable(classified_df.sparkSession, path)
    accepted_counts = {feed.name: 0 for feed in replies_by_feed}
    rejected_counts = dict(accepted_counts)
    with cached(classified_df.distinct()) as deduplicated_df:
        reject_table.record(deduplicated_df)
        counts = (
            deduplicated_df.groupBy("feed").agg(count("*"), count("reason")).collect()
        )
    for feed, total, rejected in counts:
        accepted_counts[feed], rejected_counts[feed] = total - rejected, rejected
        log.info(
            "%s feed: %d replies accepted, %d rejected",
            feed,
            total - rejected,
            rejected,
        )
    return QuarantineResult(reject_table, accepted_counts, rejected_counts)


def compute_daily_health(
    locations_df: DataFrame, replies_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Count reply outcomes and served, failed and unpolled listed locations per feed and UTC day."""
    status = col("status")
    outcomes = {
        "replies": lit(True),
        "ok": status == HTTP_OK,
        "not_found": status == 404,
        "throttled": status == 429,
        "timeouts": status.isNull(),
        "other_errors": ~status.isin(HTTP_OK, 404, 429),
    }
    fetch_date = timestamp_to_utc_date(col("fetched_at")).alias("date")
    location_stats_df = (
        union_feeds(replies_by_feed)
        .select("feed", "reply_id", "location_id", fetch_date, "status")
        .distinct()
        .groupBy("feed", "date", "location_id")
        .agg(*(count_if(condition).alias(name) for name, condition in outcomes.items()))
        .join(
            locations_df.select("location_id", lit(True).alias("listed")),
            "location_id",
            "left",
        )
    )
    daily_stats_df = location_stats_df.groupBy("feed", "date").agg(
        *(F.sum(name).alias(name) for name in outcomes),
        count_if(col("listed") & (col("ok") > 0)).alias("locations_served"),
        count_if(col("listed") & (col("ok") == 0)).alias("locations_failed"),
    )
    polled_count = col("locations_served") + col("locations_failed")
    return daily_stats_df.withColumn(
        "locations_unasked", locations_df.select(count("*")).scalar() - polled_count
    )


def quarantine_bad_replies(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Validate the replies of both feeds and return those in the reject table, with reasons."""
    path = path or new_work_path(spark, "rejected_replies")
    rejects_df = quarantine_replies(read_feeds(spark, data_dir), path).rejects.read()
    return rejects_df.select("feed", "reply_id", "location_id", "status", "reason")


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of successes, failures and locations with no data for both feeds."""
    return compute_daily_health(
        read_dataset(spark, data_dir, "locations"), read_feeds(spark, data_dir)
    )
