"""Warehouse job that loads readings into a star schema for SQL dashboards.

    cities --+
             +-- readings -- reading_conditions -- conditions
    dates ---+

A dimension member's surrogate key is a hash of its attributes. Keys are therefore stable across
reloads, and a batch is assigned its keys without a join that a hot city would skew. A hash
collision would fail the integrity check before publishing. Dates use their natural key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    month,
    quarter,
    struct,
    to_json,
    weekday,
    when,
    xxhash64,
    year,
)

from skyledger.defaults import REPORT_AS_OF
from skyledger.functions.times import (
    as_utc,
    utc_date,
    timestamp_to_utc_date,
    week_start,
)
from skyledger.operators.joins import join_lookup
from skyledger.runtime import run_concurrently, temporary_tables, new_work_path
from skyledger.schemas import RAW_COLUMNS, RAW_READINGS_SCHEMA
from skyledger.sources.datasets import read_dataset
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import distinct_days

_READING_COLUMNS = ("id", "dt", "date")
_CITY_COLUMNS = ("id", "name", "country")
_CONDITION_COLUMNS = ("weather_id", "main", "description")
_MEASURES = ("temp", "humidity", "pressure", "speed")

# Each table's schema and date partition column.
_TABLES = {
    "cities": ("city_key BIGINT, id BIGINT, name STRING, country STRING", None),
    "conditions": (
        "condition_key BIGINT, weather_id INT, main STRING, description STRING",
        None,
    ),
    "dates": (
        "date DATE, year INT, quarter INT, month INT, week_start DATE, weekday INT",
        None,
    ),
    "readings": (
        """id BIGINT, dt BIGINT, date DATE, city_key BIGINT,
        temp DOUBLE, humidity INT, pressure INT, speed DOUBLE, loaded_at TIMESTAMP""",
        "date",
    ),
    "reading_conditions": (
        "id BIGINT, dt BIGINT, date DATE, condition_key BIGINT, weight DOUBLE, loaded_at TIMESTAMP",
        "date",
    ),
    "rejects": (f"{RAW_READINGS_SCHEMA}, reason STRING, load_date DATE", "load_date"),
}


class ReferentialIntegrityError(ValueError):
    """Raised when a key does not match exactly one dimension row."""


def member_key(attributes: Sequence[str]) -> Column:
    """Hash the attributes into a surrogate key; nulls compare equal and text is not normalized."""
    return xxhash64(to_json(struct(*attributes)))


def check_referential_integrity(
    foreign_keys: Mapping[str, tuple[DataFrame, DataFrame]],
) -> None:
    """Raise unless every key matches exactly one dimension row.

    `foreign_keys` maps each key column to its referencing table and its dimension table.
    """

    def find_violations(
        key: str, referencing_df: DataFrame, dimension_df: DataFrame
    ) -> DataFrame:
        keys_df = referencing_df.select(key, lit(0).alias("rows")).union(
            dimension_df.select(key, lit(1))
        )
        violations_df = (
            keys_df.groupBy(key)
            .agg(F.sum("rows").alias("rows"))
            .filter(col("rows") != 1)
        )
        return violations_df.select(lit(key), col(key).cast("string"), "rows")

    violation = reduce(
        DataFrame.union,
        (find_violations(key, *tables) for key, tables in foreign_keys.items()),
    ).first()
    if violation:
        raise ReferentialIntegrityError(
            "{} {} has {} dimension rows".format(*violation)
        )


def _build_fact_table(df: DataFrame) -> DataFrame:
    """Build one fact row per reading, taking each column's maximum within its latest load."""
    columns = ("name", "country", *_MEASURES)
    latest_values = (
        F.max(struct("loaded_at", column))[column].alias(column) for column in columns
    )
    facts_df = df.groupBy(*_READING_COLUMNS).agg(
        *latest_values, F.max("loaded_at").alias("loaded_at")
    )
    return facts_df.select(
        *_READING_COLUMNS,
        member_key(_CITY_COLUMNS).alias("city_key"),
        *columns,
        "loaded_at",
    )


def _build_condition_bridge(df: DataFrame) -> DataFrame:
    """Build one row per reading and condition in its latest load; a reading's weights sum to 1."""
    reading_window = Window.partitionBy(*_READING_COLUMNS)
    conditions_df = df.groupBy(*_READING_COLUMNS, "condition_key").agg(
        F.max("loaded_at").alias("loaded_at")
    )
    latest_df = conditions_df.withColumn(
        "last", F.max("loaded_at").over(reading_window)
    ).filter("loaded_at = last")
    weight = 1 / count("*").over(reading_window)
    return latest_df.select(
        *_READING_COLUMNS, "condition_key", weight.alias("weight"), "loaded_at"
    )


def _build_date_dimension(facts_df: DataFrame) -> DataFrame:
    day = col("date")
    attributes = {
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "week_start": week_start(day),
        "weekday": weekday(day) + 1,
    }
    return facts_df.select(day).distinct().withColumns(attributes)


class Warehouse:
    """A star schema stored under one directory and exposed to SQL as `<prefix>_<table>`.

    Fact and bridge rows record their load time, and a merge keeps the latest version.
    Batches may therefore arrive out of order, overlap, or be replayed after a failure.
    """

    def __init__(self, spark: SparkSession, folder: str, prefix: str = "warehouse"):
        self.spark = spark
        self.prefix = prefix
        self.tables = {
            name: SnapshotTable(
                spark, f"{folder.rstrip('/')}/{name}", schema, partition_column
            )
            for name, (schema, partition_column) in _TABLES.items()
        }

    def load(self, raw: DataFrame) -> Warehouse:
        """Merge a batch of raw rows, rewriting only the affected date partitions.

        Rows without a city id or a valid timestamp go to `rejects`. If the integrity check fails,
        no dimension, fact or bridge rows are published. Dimensions are written first, so an
        interrupted load leaves no orphaned foreign keys.
        """
        reason = when(col("id").isNull(), "no_id").when(col("date").isNull(), "no_time")
        flagged_df = raw.withColumn("date", utc_date(col("dt"))).withColumn(
            "reason", reason
        )
        run_concurrently(
            self.spark,
            lambda: self._merge(flagged_df.filter(col("reason").isNull())),
            lambda: self._set_aside(flagged_df.filter(col("reason").isNotNull())),
        )
        return self

    def register(self) -> Warehouse:
        """Register the tables in the catalog. Without a metastore, each application must do so."""
        for name, table in self.tables.items():
            table.register(f"{self.prefix}_{name}")
        return self

    def read(self) -> DataFrame:
        """Return one row per fact and condition, joined to the city and condition dimensions."""
        bridge_df = self.tables["reading_conditions"].read()
        conditions_df = join_lookup(
            bridge_df, self.tables["conditions"].read(), ["condition_key"]
        )
        joined_df = self._named_facts().join(conditions_df, list(_READING_COLUMNS))
        city_columns = ("city_key", "name", "country")
        condition_columns = ("condition_key", *_CONDITION_COLUMNS)
        return joined_df.select(
            *_READING_COLUMNS, *city_columns, *condition_columns, "weight", *_MEASURES
        )

    def _named_facts(self, days: Sequence[date] | None = None) -> DataFrame:
        cities_df = self.tables["cities"].read().drop("id")
        return join_lookup(self.tables["readings"].read(days), cities_df, ["city_key"])

    def _merge(self, valid_df: DataFrame) -> None:
        batch_df = valid_df.withColumn("condition_key", member_key(_CONDITION_COLUMNS))
        days = distinct_days(batch_df, "date")

        def union_with_batch(existing_df: DataFrame) -> DataFrame:
            return existing_df.unionByName(batch_df.select(existing_df.columns))

        existing_facts_df = self._named_facts(days).drop("city_key")
        existing_bridge_df = self.tables["reading_conditions"].read(days).drop("weight")
        with temporary_tables(self.spark, "warehouse") as materialize:
            facts_df, bridge_df = run_concurrently(
                self.spark,
                lambda: materialize(
                    _build_fact_table(union_with_batch(existing_facts_df))
                ),
                lambda: materialize(
                    _build_condition_bridge(union_with_batch(existing_bridge_df))
                ),
            )
            members = {
                "cities": facts_df.select("city_key", *_CITY_COLUMNS),
                "conditions": batch_df.select("condition_key", *_CONDITION_COLUMNS),
                "dates": _build_date_dimension(facts_df),
            }
            self._publish(members, facts_df.drop("name", "country"), bridge_df, days)

    def _publish(
        self,
        members: dict[str, DataFrame],
        facts_df: DataFrame,
        links: DataFrame,
        days: list[date],
    ) -> None:
        tables = self.tables
        dimensions = {
            name: tables[name].read().union(new_df).distinct()
            for name, new_df in members.items()
        }
        check_referential_integrity(
            {
                "city_key": (facts_df, dimensions["cities"]),
                "date": (facts_df, dimensions["dates"]),
                "condition_key": (links, dimensions["conditions"]),
            }
        )
        run_concurrently(
            self.spark,
            *(partial(tables[name].replace, dimensions[name]) for name in dimensions),
        )
        run_concurrently(
            self.spark,
            lambda: tables["readings"].replace_days(facts_df, days),
            lambda: tables["reading_conditions"].replace_days(links, days),
        )

    def _set_aside(self, invalid_df: DataFrame) -> None:
        load_date = timestamp_to_utc_date(col("loaded_at")).alias("load_date")
        new_rejects_df = invalid_df.select(
            *RAW_COLUMNS, "loaded_at", "reason", load_date
        )
        rejects_table = self.tables["rejects"]
        days = distinct_days(new_rejects_df, "load_date")
        rejects_table.replace_days(
            rejects_table.read(days).union(new_rejects_df).distinct(), days
        )


def load_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_AS_OF,
    path: str | None = None,
) -> DataFrame:
    """Load the readings into a star schema in two batches, split at `as_of`, and read it back."""
    raw_df = read_dataset(spark, data_dir, "raw_readings")
    is_before_cutoff = col("loaded_at") < as_utc(as_of)
    warehouse = Warehouse(spark, path or new_work_path(spark, "warehouse"))
    return (
        warehouse.load(raw_df.filter(is_before_cutoff))
        .load(raw_df.filter(~is_before_cutoff))
        .register()
        .read()
    )
