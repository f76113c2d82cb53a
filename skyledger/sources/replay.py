"""Replay recorded service replies to run a job without network access or an API key."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    dense_rank,
    sort_array,
    struct,
)

from skyledger.operators.replies import FEEDS, Feed, union_feeds
from skyledger.sources.datasets import read_dataset
from skyledger.sources.service import TransportFactory, Transport


def _make_replay_transport(requests: pd.DataFrame) -> Transport:
    replies_by_request = dict(zip(requests["request"], map(iter, requests["script"])))

    def replay_request(request: str, timeout: float) -> tuple[int, str]:
        reply = next(replies_by_request[request], None)
        if reply is None or pd.isna(reply["status"]):
            raise TimeoutError(f"no answer in {timeout} seconds")
        return int(reply["status"]), reply["body"]

    return replay_request


@dataclass(frozen=True)
class RecordedService:
    """Returns the nth recorded reply for a location's nth request, and times out once exhausted.

    Recorded replies are joined to each request so they are available in the task that sends it.
    """

    replies: Mapping[Feed, DataFrame]

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> RecordedService:
        """Create a recorded service from the reply datasets in `data_dir`."""
        return cls(
            {feed: read_dataset(spark, data_dir, feed.dataset) for feed in FEEDS}
        )

    def route(
        self, requests: DataFrame, max_attempts: int
    ) -> tuple[DataFrame, TransportFactory]:
        join_keys = ["feed", "location_id"]
        attempt_rank = dense_rank().over(
            Window.partitionBy(join_keys).orderBy("fetched_at", "reply_id")
        )
        # Spark also applies the rank limit before the shuffle, reducing skew from hot locations.
        earliest = (
            union_feeds(self.replies)
            .withColumn("turn", attempt_rank)
            .where(col("turn") <= max_attempts)
        )
        ordered_replies = sort_array(collect_set(struct("turn", "status", "body")))
        routed = requests.join(
            earliest.groupBy(join_keys).agg(ordered_replies.alias("script")),
            join_keys,
            "left",
        )
        columns = {
            # Locations with identical requests have separate recordings, so make the key unique.
            "request": concat_ws("#", "request", "location_id"),
            "script": coalesce("script", array()),
        }
        return routed.withColumns(columns), _make_replay_transport
