"""Streaming tables of variable-length intervals: rain episodes and fetch outages.

Intervals are partitioned by end date, and the table metadata records the earliest start date in
each partition. A batch therefore reads only the partitions whose date range overlaps one of its
rows, however late that row arrives.

Intervals hold row counts, so each table also logs its input rows with their batch id. This
distinguishes a true duplicate from a row logged by an interrupted attempt at the same batch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    struct,
    unix_seconds,
)

from skyledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    time_bucket,
    utc_date,
    timestamp_to_utc_date,
)
from skyledger.functions.weather import RAIN
from skyledger.operators.joins import join_lookup
from skyledger.operators.readings import with_utc_date, filter_not_null
from skyledger.operators.replies import CURRENT_FEED, HTTP_OK
from skyledger.operators.sequences import in_sequence, runs
from skyledger.runtime import cached, new_work_path
from skyledger.sources.datasets import stream_dataset
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import DailyLog, distinct_days
from skyledger.streaming.running import LiveTable, Stamp


def _read_overlapping_partitions(
    table: SnapshotTable, spans: Sequence[tuple[date, date]]
) -> DataFrame:
    """Read the partitions that may hold an interval overlapping any (start, end) in `spans`."""
    min_start_dates = table.version().notes.get("begins", {})
    return table.read(
        day
        for day in table.days()
        if any(
            start <= day and min_start_dates[str(day)] <= str(end)
            for start, end in spans
        )
    )


def _append_batch(log: DailyLog, df: DataFrame, batch_info: Stamp) -> None:
    log.append(df.withColumn("batch", lit(batch_info["batch"]).cast("long")))


def _replace_intervals(
    table: SnapshotTable,
    stale_keys: DataFrame,
    new_df: DataFrame,
    start_date: Column,
    batch_info: Stamp,
) -> None:
    """Replace the rows matching `stale_keys` with `new_df`, tracking min `start_date` per partition."""
    min_start_dates = dict(table.version().notes.get("begins", {}))
    with cached(new_df):
        new_start_dates = dict(new_df.groupBy("date").agg(F.min(start_date)).collect())
        for day, start in new_start_dates.items():
            min_start_dates[str(day)] = min(
                str(start), min_start_dates.get(str(day), str(day))
            )
        days = new_start_dates.keys() | distinct_days(stale_keys, "date")
        table.replace_rows(
            stale_keys, new_df, days, batch_info | {"begins": min_start_dates}
        )


class RainEpisodes(LiveTable):
    """Sessionizes each city's rain readings into episodes, with gaps of at most `gap` seconds.

    Episodes can grow or merge but never split, so new readings are merged into the stored episodes.
    """

    schema = "id BIGINT, first_dt BIGINT, last_dt BIGINT, readings BIGINT, date DATE"
    gap = 6 * HOUR

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "id BIGINT, dt BIGINT, batch BIGINT, date DATE"
        self.seen = DailyLog(spark, f"{self.path}/seen", schema, "date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_not_null(with_utc_date(stream_df), "id")
            .filter(col("main") == RAIN)
            .select("id", "dt", "date")
        )

    def apply(self, batch_df: DataFrame, batch_info: Stamp) -> None:
        with cached(batch_df.distinct()) as deduped_df:
            days = distinct_days(deduped_df, "date")
            if not days:
                return
            processed_df = self.seen.read(days).filter(
                col("batch") < batch_info["batch"]
            )
            _append_batch(self.seen, deduped_df, batch_info)

            with cached(
                self._pieces(deduped_df.join(processed_df, ["id", "dt"], "left_anti"))
            ) as partials_df:
                margin = timedelta(days=math.ceil(self.gap / DAY))
                stored_df = _read_overlapping_partitions(
                    self.table, [(day - margin, day + margin) for day in days]
                )
                earliest_df = partials_df.groupBy("id").agg(
                    F.min("first_dt").alias("earliest")
                )
                may_merge = col("last_dt") + self.gap >= col("earliest")
                affected_df = stored_df.join(earliest_df, "id").filter(may_merge)
                episodes_df = self._join_up(
                    partials_df.unionByName(affected_df, allowMissingColumns=True)
                )
                stale_keys = affected_df.select("id", "first_dt", "date")
                _replace_intervals(
                    self.table,
                    stale_keys,
                    episodes_df,
                    utc_date(col("first_dt")),
                    batch_info,
                )

    def read(self) -> DataFrame:
        return self.table.read().drop("date")

    def _pieces(self, readings_df: DataFrame) -> DataFrame:
        """Pre-aggregate by city and `gap`-second bucket, whose readings always share an episode."""
        return readings_df.groupBy(
            "id", time_bucket(col("dt"), self.gap).alias("block")
        ).agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            count("*").alias("readings"),
        )

    def _join_up(self, partials_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("id").orderBy("first_dt")
        prev_max_end = F.max("last_dt").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partials_df.withColumn("starts", col("first_dt") - prev_max_end > self.gap)
            .withColumn("episode", count_if("starts").over(window))
            .groupBy("id", "episode")
            .agg(
                F.min("first_dt").alias("first_dt"),
                F.max("last_dt").alias("last_dt"),
                F.sum("readings").alias("readings"),
                utc_date(F.max("last_dt")).alias("date"),
            )
            .drop("episode")
        )


class FetchOutages(LiveTable):
    """Runs of at least `min_failures` consecutive failed requests for one location.

    Shorter runs are stored too, since they may grow. A late-arriving success can split a run, so a
    location's runs are recomputed between two bounds: `restart`, the time of its earliest new
    reply, and `seal`, the first previously processed success after its new replies. Nothing past
    that can change, so replies for widely separated days are handled in separate date ranges,
    identified by the `span` column.
    """

    schema = """
        location_id BIGINT, first_reply_id BIGINT, started_at TIMESTAMP, failures BIGINT,
        recovered_at TIMESTAMP, date DATE
    """
    min_failures = 3
    _KEY = ("location_id", "span")
    _STILL_OPEN = date(9999, 12, 31)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = """
            location_id BIGINT, fetched_at TIMESTAMP, reply_id BIGINT, failed BOOLEAN,
            batch BIGINT, date DATE
        """
        self.seen = DailyLog(spark, f"{self.path}/seen", schema, "date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        failed = ~col("status").eqNullSafe(HTTP_OK)
        day = timestamp_to_utc_date(col("fetched_at"))
        return stream_df.select(
            "location_id",
            "fetched_at",
            "reply_id",
            failed.alias("failed"),
            day.alias("date"),
        )

    def apply(self, batch_df: DataFrame, batch_info: Stamp) -> None:
        days = distinct_days(batch_df, "date")
        if not days:
            return
        _append_batch(self.seen, batch_df, batch_info)
        spans = self._sealed_spans(days, batch_info)
        log_df = self._logged(spans, batch_info)
        lower_bound = col("restart")
        upper_bound = col("seal")
        with cached(self._limits(log_df)) as bounds_df:
            replies_df = join_lookup(log_df, bounds_df, self._KEY).filter(
                (col("fetched_at") >= lower_bound)
                & (
                    upper_bound.isNull()
                    | (struct("fetched_at", "reply_id") <= upper_bound)
                )
            )
            affected_df = join_lookup(
                _read_overlapping_partitions(self.table, spans),
                bounds_df,
                ["location_id"],
            ).filter(
                (col("recovered_at").isNull() | (col("recovered_at") >= lower_bound))
                & (
                    upper_bound.isNull()
                    | (struct("started_at", "first_reply_id") < upper_bound)
                )
            )
            with cached(
                self._stretches(replies_df.select(log_df.columns), affected_df)
            ) as runs_df:
                stale_keys = affected_df.select("location_id", "first_reply_id", "date")
                start_date = timestamp_to_utc_date(col("started_at"))
                _replace_intervals(
                    self.table,
                    stale_keys,
                    self._failing_runs(runs_df),
                    start_date,
                    batch_info,
                )

    def read(self) -> DataFrame:
        return (
            self.table.read().filter(col("failures") >= self.min_failures).drop("date")
        )

    def _sealed_spans(
        self, days: list[date], batch_info: Stamp
    ) -> list[tuple[date, date]]:
        """Extend date ranges from `days` until each has all its upper bounds or the log ends."""
        log_days = list(map(date.fromisoformat, self.seen.days()))
        lookahead = 0
        while True:
            spans: list[tuple[date, date]] = []
            for day in days:
                index = log_days.index(day)
                start = (
                    spans.pop()[0]
                    if spans and spans[-1][1] >= log_days[index - 1]
                    else day
                )
                spans.append(
                    (start, log_days[min(index + lookahead, len(log_days) - 1)])
                )
            extendable_spans = [span for span in spans if span[1] < log_days[-1]]
            if not extendable_spans:
                return spans
            if (
                self._limits(self._logged(extendable_spans, batch_info))
                .filter("seal IS NULL")
                .isEmpty()
            ):
                return spans
            lookahead = 2 * lookahead + 1

    def _logged(self, spans: list[tuple[date, date]], batch_info: Stamp) -> DataFrame:
        """Return the distinct replies per `span`; `counted` flags those from an earlier batch."""
        days = (
            d
            for d in self.seen.days()
            if any(str(start) <= d <= str(end) for start, end in spans)
        )
        prior_starts = F.filter(
            lit([start for start, _ in spans]), lambda day: day <= col("date")
        )
        return (
            self.seen.read(days)
            .groupBy(
                "location_id",
                size(prior_starts).alias("span"),
                "fetched_at",
                "reply_id",
                "failed",
            )
            .agg((F.min("batch") < batch_info["batch"]).alias("counted"))
        )

    def _limits(self, log_df: DataFrame) -> DataFrame:
        """Return the bounds (`restart`, nullable `seal`) per location and span with new replies."""
        new_by_key = log_df.filter("NOT counted").groupBy(*self._KEY)
        fetched_at = col("fetched_at")
        new_ranges_df = new_by_key.agg(
            F.min(fetched_at).alias("restart"), F.max(fetched_at).alias("end")
        )
        successes_df = join_lookup(
            log_df.filter("counted AND NOT failed"), new_ranges_df, self._KEY
        )
        upper_bound = F.min(struct("fetched_at", "reply_id")).alias("seal")
        upper_bounds_df = (
            successes_df.filter(fetched_at > col("end"))
            .groupBy(*self._KEY)
            .agg(upper_bound)
        )
        return new_ranges_df.drop("end").join(upper_bounds_df, list(self._KEY), "left")

    @staticmethod
    def _block(timestamp_col: str) -> Column:
        return time_bucket(unix_seconds(timestamp_col), MINUTE)

    def _stretches(self, replies_df: DataFrame, affected_df: DataFrame) -> DataFrame:
        """Compute failure and success runs in `replies_df`, continuing the runs in `affected_df`.

        Any failures of those stored runs that are missing from `replies_df` precede `restart`. They
        are represented by a single row at the position of the first, weighted by their count.
        """
        stored_df = affected_df.groupBy(*self._KEY).agg(
            F.min(struct("started_at", "first_reply_id")).alias("first"),
            F.sum("failures").alias("failures"),
        )
        recounted_df = (
            replies_df.filter(col("failed") & col("counted"))
            .groupBy(*self._KEY)
            .count()
        )
        carryover_df = stored_df.join(recounted_df, list(self._KEY), "left").select(
            *self._KEY,
            col("first.started_at").alias("fetched_at"),
            col("first.first_reply_id").alias("reply_id"),
            lit(True).alias("failed"),
            (col("failures") - coalesce("count", lit(0))).alias("weight"),
        )
        weighted_df = replies_df.drop("counted").withColumn("weight", lit(1))
        weighted_df = weighted_df.unionByName(carryover_df.filter(col("weight") > 0))
        order_cols = ["fetched_at", "reply_id"]
        return runs(
            weighted_df,
            self._KEY,
            order_cols,
            self._block("fetched_at"),
            ["failed"],
            "weight",
        )

    def _failing_runs(self, runs_df: DataFrame) -> DataFrame:
        order_cols = ["first_fetched_at", "first_reply_id"]
        ordered_df = in_sequence(
            runs_df, self._KEY, order_cols, self._block("first_fetched_at")
        )
        return ordered_df.filter("failed").select(
            "location_id",
            "first_reply_id",
            col("first_fetched_at").alias("started_at"),
            col("length").alias("failures"),
            col("following").alias("recovered_at"),
            coalesce(
                timestamp_to_utc_date(col("following")), lit(self._STILL_OPEN)
            ).alias("date"),
        )


def stream_rain_episodes(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Group each city's rain readings into episodes as they arrive."""
    episodes = RainEpisodes(spark, path or new_work_path(spark, "rain_episodes"))
    return episodes.catch_up(stream_dataset(spark, data_dir, "raw_readings")).read()


def stream_fetch_outages(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Detect consecutive request failures per location and record when each location recovers."""
    outages = FetchOutages(spark, path or new_work_path(spark, "fetch_outages"))
    return outages.catch_up(
        stream_dataset(spark, data_dir, CURRENT_FEED.dataset)
    ).read()
