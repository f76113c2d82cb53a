"""Tables that merge late and revised readings by rewriting only the affected date partitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, when

from skyledger.defaults import REPORT_AS_OF
from skyledger.functions.times import as_utc, build_date_filter
from skyledger.operators.ranking import get_max_row_per_key
from skyledger.operators.readings import (
    READING_KEY,
    group_by_city_and_day,
    with_utc_date,
    distinct_readings,
    filter_not_null,
)
from skyledger.runtime import cached, new_work_path
from skyledger.sources.datasets import read_dataset
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import distinct_days

_MEASURES = ("temp", "humidity", "pressure")


class ReadingTable:
    """A table with one row per city and timestamp, where revised readings overwrite old ones."""

    _SCHEMA = """
        id BIGINT, dt BIGINT, temp DOUBLE, humidity INT, pressure INT,
        action STRING, merged_in INT, date DATE
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, self._SCHEMA, "date")

    def rebuild(self, raw_df: DataFrame) -> ReadingTable:
        """Rebuild the table from the most recently loaded version of each raw reading."""
        readings_df = filter_not_null(raw_df, *READING_KEY).select(
            *READING_KEY, *_MEASURES, "loaded_at"
        )
        latest_df = get_max_row_per_key(
            readings_df, READING_KEY, ["loaded_at", *_MEASURES]
        ).drop("loaded_at")
        audit_columns = {"action": lit("kept"), "merged_in": lit(0)}
        self.table.replace(with_utc_date(latest_df).withColumns(audit_columns))
        return self

    def merge(self, payloads: DataFrame) -> ReadingTable:
        """Upsert the most recently fetched payload per key; nulls also overwrite stored values."""
        new_values = struct(*(f"main.{measure}" for measure in _MEASURES)).alias("new")
        updates_df = filter_not_null(payloads, "id").select(
            *READING_KEY, "fetched_at", "payload_id", new_values
        )
        latest_df = get_max_row_per_key(
            with_utc_date(updates_df), READING_KEY, ["fetched_at", "payload_id"]
        )
        with cached(latest_df.select(*READING_KEY, "new", "date")) as batch_df:
            days = distinct_days(batch_df, "date")
            joined_df = self.table.read(days).join(
                batch_df, [*READING_KEY, "date"], "full"
            )
            self.table.replace_days(self._resolve(joined_df), days)
        return self

    def read(self) -> DataFrame:
        """Read the table with the last merge's `action`: inserted, updated, confirmed or kept."""
        in_last_merge = col("merged_in") == self.table.version().number
        action = when(in_last_merge, col("action")).otherwise("kept")
        return self.table.read().select(
            *READING_KEY, *_MEASURES, action.alias("action")
        )

    def _resolve(self, joined_df: DataFrame) -> DataFrame:
        old_values = struct(*_MEASURES)
        new_values = col("new")
        action = (
            when(new_values.isNull(), "kept")
            .when(col("merged_in").isNull(), "inserted")
            .when(new_values.eqNullSafe(old_values), "confirmed")
            .otherwise("updated")
        )
        return joined_df.select(
            *READING_KEY,
            *(
                coalesce(new_values, old_values)[measure].alias(measure)
                for measure in _MEASURES
            ),
            action.alias("action"),
            lit(self.table.version().number + 1).alias("merged_in"),
            "date",
        )


def summarize_days(raw_df: DataFrame) -> DataFrame:
    """Return the reading count and min, max and mean temperature per city and UTC day."""
    return group_by_city_and_day(distinct_readings(with_utc_date(raw_df), "temp")).agg(
        count("*").alias("readings"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        avg("temp").alias("mean_temp"),
    )


class DailySummary:
    """The materialized result of `summarize_days` over the raw table.

    A revised reading cannot be applied to a mean incrementally, so a refresh recomputes the
    affected cities and days from the raw table. This also makes it idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, day_column="date")

    def rebuild(self, raw_df: DataFrame) -> DailySummary:
        """Recompute the full summary from `raw_df`."""
        self.table.replace(summarize_days(raw_df).withColumn("refreshed_in", lit(0)))
        return self

    def refresh(self, raw_df: DataFrame, batch_df: DataFrame) -> DailySummary:
        """Update the summary for `batch_df`, the rows added to `raw_df` since the last run."""
        with cached(
            with_utc_date(filter_not_null(batch_df, "id"))
            .select("id", "date")
            .distinct()
        ) as affected_keys_df:
            days = distinct_days(affected_keys_df, "date")
            # Aggregate before joining so that a heavily polled city does not skew the join.
            summary_df = summarize_days(
                raw_df.filter(build_date_filter(col("dt"), days))
            )
            summary_df = summary_df.join(affected_keys_df, ["id", "date"], "left_semi")
            version = lit(self.table.version().number + 1)
            self.table.replace_rows(
                affected_keys_df, summary_df.withColumn("refreshed_in", version), days
            )
        return self

    def read(self) -> DataFrame:
        """Read the summary; `refreshed` flags the rows recomputed by the last refresh."""
        is_refreshed = col("refreshed_in") == self.table.version().number
        return (
            self.table.read().withColumn("refreshed", is_refreshed).drop("refreshed_in")
        )


def upsert_readings(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the deduplicated raw readings, upsert the landed documents and return the result."""
    table = ReadingTable(spark, path or new_work_path(spark, "readings"))
    table.rebuild(read_dataset(spark, data_dir, "raw_readings"))
    return table.merge(read_dataset(spark, data_dir, "landed_payloads")).read()


def refresh_changed_days(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_AS_OF,
    path: str | None = None,
) -> DataFrame:
    """Build the daily summary from rows loaded before `as_of`, then refresh it with later loads."""
    raw_df = read_dataset(spark, data_dir, "raw_readings")
    is_before_cutoff = col("loaded_at") < as_utc(as_of)
    summary = DailySummary(spark, path or new_work_path(spark, "daily_summary"))
    return (
        summary.rebuild(raw_df.filter(is_before_cutoff))
        .refresh(raw_df, raw_df.filter(~is_before_cutoff))
        .read()
    )
