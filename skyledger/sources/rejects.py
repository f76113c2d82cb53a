"""Dead-letter table for replies that produced no data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.functions.times import format_partition_date
from skyledger.schemas import REPLIES_SCHEMA
from skyledger.sources.tables import DailyLog


class RejectTable(DailyLog):
    """Deduplicated rejected replies, stored with their reason and original body for replay."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"feed STRING, {REPLIES_SCHEMA}, reason STRING, ingest_day STRING"
        super().__init__(spark, path, schema, "ingest_day")

    def record(self, replies: DataFrame, feed: str | None = None) -> None:
        """Append replies with a non-null `reason`; `feed` defaults to their `feed` column."""
        rejected = replies.filter(col("reason").isNotNull()).withColumns(
            {
                "feed": lit(feed) if feed else col("feed"),
                "ingest_day": format_partition_date(col("fetched_at")),
            }
        )
        self.append_missing(
            rejected.select(self.schema.names).distinct(), ["feed", "reply_id"]
        )
