"""Append-only file-based tables and temporary view registration."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from skyledger.sources import files


class SchemaConflict(ValueError):
    """Raised when a column's type in a batch conflicts with the table schema."""


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(columns).filter(lit(False))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the session-scoped temporary view `name` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def distinct_days(df: DataFrame, day_column: str) -> list[Any]:
    """Return the sorted distinct dates in `df`.

    Collecting is safe because the result size is bounded by the date range, not the data volume.
    """
    return sorted(row[0] for row in df.select(day_column).distinct().collect())


def append(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Append `df` to the table at `path`, creating it if it does not exist.

    Partitioned writes are rebalanced: a small partition becomes one file and a large one is split.
    """
    if files.exists(df.sparkSession, f"{path}/_spark_metadata"):
        raise ValueError(
            f"a stream fills {path}, and its readers would not see appended files"
        )
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    # Hadoop commits all task output found under the job's attempt ID. A random ID prevents this
    # write from committing orphaned output from a killed job.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(30) + 1
    )
    writer.format(file_format).mode("append").partitionBy(*partition_by).save(path)


def read_with_schema_evolution(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table with schema merging. Columns added later are null in older rows."""
    return spark.read.format(file_format).option("mergeSchema", "true").load(path)


def check_type_compatibility(
    table_schema: StructType, batch_schema: StructType
) -> None:
    """Raise if a column's type differs between schemas, which would make old files unreadable."""
    table_types = {
        field.name.lower(): field.dataType.simpleString() for field in table_schema
    }
    conflicts = [
        f"{field.name} is {table_type} in the table but {field.dataType.simpleString()} in the batch"
        for field in batch_schema
        if (table_type := table_types.get(field.name.lower()))
        not in (None, field.dataType.simpleString())
    ]
    if conflicts:
        raise SchemaConflict("; ".join(conflicts))


def append_with_schema_evolution(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Append a batch, allowing new columns but rejecting type changes to existing ones."""
    spark = df.sparkSession
    if files.list_names(spark, path):
        check_type_compatibility(
            read_with_schema_evolution(spark, path, file_format).schema, df.schema
        )
    append(df, path, file_format=file_format)


class DailyLog:
    """An append-only, date-partitioned table that lets jobs read only the partitions they need."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day_column: str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.day_column = day_column
        self.file_format = file_format

    def days(self) -> list[str]:
        """Return the partition values as they appear in the directory names."""
        return [
            name.partition("=")[2] for name in files.list_names(self.spark, self.path)
        ]

    def read(self, days: Iterable[Any] | None = None) -> DataFrame:
        """Read the partitions in `days`, or all by default. An unwritten table reads as empty."""
        existing = self.days()
        selected = (
            existing if days is None else sorted(set(existing) & set(map(str, days)))
        )
        if not selected:
            return empty_table(self.spark, self.schema)
        paths = [f"{self.path}/{self.day_column}={day}" for day in selected]
        return self._scan([self.path] if selected == existing else paths).select(
            self.schema.names
        )

    def append(self, df: DataFrame) -> None:
        """Append all rows of `df`."""
        append(self._encode(df), self.path, [self.day_column], self.file_format)

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose keys are not in the target partitions, using a null-safe anti join."""
        if not self.days():
            return df
        existing_df = self._keyed_rows(distinct_days(df, self.day_column))
        return df.join(
            existing_df,
            [df[key].eqNullSafe(existing_df[key]) for key in keys],
            "left_anti",
        )

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append new rows, so that a retry completes an interrupted write.

        `keys` must uniquely identify a row, so that a failure between any two files is recoverable.
        """
        self.append(self.missing(df, keys))

    def _keyed_rows(self, days: Iterable[Any]) -> DataFrame:
        return self.read(days)

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.format(self.file_format).load(paths)

    def _encode(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names)
