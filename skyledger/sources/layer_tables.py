"""Table storage for the raw and trusted layers, with schema evolution and rollback metadata."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.types import StructType

from skyledger.functions.times import DAY, midnight_epoch
from skyledger.schemas import RAW_SCHEMA
from skyledger.sources import files
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import check_type_compatibility


class AddedColumns:
    """Tracks columns added by schema evolution, as one metadata file each under the table path.

    Readers and later loads can discover them without opening any data files. Older rows have nulls
    in these columns.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        self.folder = f"{table_path.rstrip('/')}/_columns"

    def names(self) -> list[str]:
        """Return the sorted names of the added columns."""
        return files.list_names(self.spark, self.folder)

    def after(self, base_ddl: str) -> str:
        """Return `base_ddl` with the added column definitions appended."""
        added_ddl = (
            files.read_text(self.spark, f"{self.folder}/{name}")
            for name in self.names()
        )
        return ", ".join([base_ddl, *added_ddl])

    def record(self, base_ddl: str, df: DataFrame) -> None:
        """Register new columns in `df` beyond `base_ddl`, failing on a type mismatch."""
        known_schema = StructType.fromDDL(self.after(base_ddl))
        check_type_compatibility(known_schema, df.schema)
        for field in df.schema:
            if field.name not in known_schema.names:
                definition = f"{field.name} {field.dataType.simpleString()}"
                files.create_text(self.spark, f"{self.folder}/{field.name}", definition)


class WithdrawnLoads:
    """Tracks rolled-back loads, as one marker file each under the table path."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        self.table_path = table_path.rstrip("/")
        self.folder = f"{self.table_path}/_withdrawn"

    def loads(self) -> list[int]:
        """Return the sorted timestamps of rolled-back loads, in epoch milliseconds."""
        return sorted(map(int, files.list_names(self.spark, self.folder)))

    def record(self, loads: Collection[int]) -> None:
        """Mark `loads` as rolled back, skipping any that are already marked."""
        for load in sorted(set(loads) - set(self.loads())):
            files.create_text(self.spark, f"{self.folder}/{load}", "")

    def leave_out(self, df: DataFrame) -> DataFrame:
        """Exclude rolled-back loads from a batch or streaming read through partition pruning."""
        loads = self.loads()
        return df.filter(~col("load").isin(loads)) if loads else df

    def folders(self) -> list[str]:
        """Return the partition directories of rolled-back loads, for cleanup by a retention job."""
        path = self.table_path
        rolled_back = {f"load={load}" for load in self.loads()}
        date_dirs = [
            f"{path}/{name}"
            for name in files.list_names(self.spark, path)
            if "date=" in name
        ]
        return [
            f"{parent}/{name}"
            for parent in (path, *date_dirs)
            for name in files.list_names(self.spark, parent)
            if name in rolled_back
        ]


def _with_load_time(df: DataFrame) -> DataFrame:
    return df.withColumn("loaded_at", timestamp_millis("load")).drop("load")


class RawTable:
    """The raw table, partitioned by load timestamp as `load=<epoch milliseconds>`.

    Data files contain only the raw columns. A compacted snapshot is stored alongside the table and
    read in place of the loads it covers; the original partitions are retained for the stream into
    the trusted layer.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self.added = AddedColumns(spark, path)
        self.withdrawn = WithdrawnLoads(spark, path)
        self.compacted = SnapshotTable(
            spark, f"{self.path}_compacted", file_format=file_format
        )

    @staticmethod
    def current_load() -> Column:
        """Return the `load` column for a micro-batch; a replayed batch keeps its timestamp."""
        return unix_millis(current_timestamp()).alias("load")

    def has_loads(self) -> bool:
        """Return whether the table has any `load` partitions."""
        return bool(self.load_times())

    def load_times(self, day: date | None = None) -> list[int]:
        """Return sorted `load` values, including rolled-back ones, optionally for one UTC day."""
        split_names = (
            name.partition("=") for name in files.list_names(self.spark, self.path)
        )
        loads = sorted(
            int(value) for column, _, value in split_names if column == "load"
        )
        return [
            load
            for load in loads
            if day is None or 0 <= load // 1000 - midnight_epoch(day) < DAY
        ]

    def layout(self) -> str:
        """Return the DDL schema of the stored columns plus `load`."""
        return f"{self.added.after(RAW_SCHEMA)}, load BIGINT"

    def loads(self) -> DataFrame:
        """Read all rows as originally loaded, with `load`, excluding rolled-back loads."""
        return self.withdrawn.leave_out(self._scan())

    def rows_of(self, loads: Collection[int]) -> DataFrame:
        """Read the given loads with `loaded_at`, even if they were rolled back."""
        return _with_load_time(self._scan().filter(col("load").isin(list(loads))))

    def compacted_through(self) -> int | None:
        """Return the last load covered by the compacted snapshot.

        Returns None if there is no snapshot or it includes a load that has since been rolled back.
        """
        metadata = self.compacted.version().notes
        max_load = metadata.get("through")
        new_rollbacks = set(self.withdrawn.loads()) - set(metadata.get("without", ()))
        return (
            None
            if max_load is None or any(load <= max_load for load in new_rollbacks)
            else max_load
        )

    def read(self, max_load: int | None = None) -> DataFrame:
        """Read rows with `loaded_at`, plus `copies` once compacted, optionally up to `max_load`."""
        load = col("load")
        last_compacted = self.compacted_through()
        df = self.loads() if max_load is None else self.loads().filter(load <= max_load)
        if last_compacted is None:
            return _with_load_time(df)
        uncompacted = _with_load_time(df.filter(load > last_compacted)).withColumn(
            "copies", lit(1)
        )
        return uncompacted.unionByName(self.compacted.read(), allowMissingColumns=True)

    def _scan(self) -> DataFrame:
        return self.spark.read.load(self.path, self.file_format, self.layout())
