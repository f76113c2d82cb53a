"""Snapshot tables with atomic full-table and partition-level overwrites.

Spark's built-in overwrite deletes before it writes, so a failure in between loses the table. Here
each write goes to a new directory under `data/` and is then committed by a small numbered manifest
under `versions/` that lists the table's directories. Readers use the highest version, so they see
either the old snapshot or the new one. Concurrent writers are not supported. Old directories are
retained for in-flight readers; `superseded_folders` lists them for a retention job.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources import files
from skyledger.sources.tables import empty_table, check_type_compatibility

_UNPARTITIONED_KEY = "*"


@dataclass(frozen=True)
class Version:
    """The manifest of a committed snapshot. Version 0 means the table has never been written."""

    number: int = 0
    schema: dict[str, Any] | None = None
    # Maps each partition value to its directory. Unpartitioned tables use `_UNPARTITIONED_KEY`.
    folders: dict[str, str] = field(default_factory=dict)
    # Metadata that must be committed atomically with the data, such as the last applied batch.
    notes: dict[str, Any] = field(default_factory=dict)


class SnapshotTable:
    """A versioned table, optionally partitioned by the non-null date column `day_column`.

    The partition column can also be a bucket number. If `schema` is provided, reading the table
    before its first write returns an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        day_column: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.day_column = day_column
        self.file_format = file_format
        self._latest: Version | None = None

    def version(self) -> Version:
        """Return the latest committed version.

        Only the first call lists the manifests; later calls probe for the next version numbers.
        """
        if self._latest is None:
            names = files.list_names(self.spark, f"{self.path}/versions")
            self._latest, number = Version(), (
                int(names[-1].partition(".")[0]) if names else 0
            )
        else:
            number = self._latest.number
            while files.is_file(self.spark, self._version_file(number + 1)):
                number += 1
        if number > self._latest.number:
            manifest_json = files.read_text(self.spark, self._version_file(number))
            self._latest = Version(**json.loads(manifest_json))
        return self._latest

    def days(self) -> list[date]:
        """Return the sorted partition dates of a date-partitioned table."""
        return sorted(map(date.fromisoformat, self.version().folders))

    def location(self) -> str:
        """Return an unpartitioned table's current data directory, for readers outside Spark."""
        return f"{self.path}/data/{self.version().folders[_UNPARTITIONED_KEY]}"

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions in `days`."""
        version = self.version()
        schema = StructType.fromJson(version.schema) if version.schema else self.schema
        if schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        selected = set(version.folders) if days is None else set(map(str, days))
        paths = [
            f"{self.path}/data/{folder}"
            for day, folder in version.folders.items()
            if day in selected
        ]
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).format(self.file_format)
        if _UNPARTITIONED_KEY not in version.folders:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.load(paths).select(schema.names)

    def replace(
        self, df: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> SnapshotTable:
        """Atomically overwrite the entire table with `df`."""
        self._publish(self.version(), df, {}, metadata)
        return self

    def replace_days(
        self,
        df: DataFrame,
        days: Iterable[date],
        metadata: Mapping[str, Any] | None = None,
    ) -> SnapshotTable:
        """Overwrite the partitions in `days` with `df`, leaving all other partitions untouched."""
        version = self.version()
        replaced = set(map(str, days))
        retained = {
            day: folder
            for day, folder in version.folders.items()
            if day not in replaced
        }
        self._publish(version, df, retained, metadata)
        return self

    def replace_rows(
        self,
        delete_keys_df: DataFrame,
        updates_df: DataFrame,
        days: Collection[date],
        metadata: Mapping[str, Any] | None = None,
    ) -> SnapshotTable:
        """Within `days`, delete the rows matching `delete_keys_df` and insert `updates_df`.

        All columns of `delete_keys_df` are used as join keys.
        """
        unchanged_df = self.read(days).join(
            delete_keys_df, delete_keys_df.columns, "left_anti"
        )
        return self.replace_days(updates_df.unionByName(unchanged_df), days, metadata)

    def register(self, name: str) -> DataFrame:
        """Register the current snapshot as the external catalog table `name` and return it."""
        catalog = self.spark.catalog
        # Qualify the name with its database so it cannot resolve to a temporary view.
        name = name if "." in name else f"{catalog.currentDatabase()}.{name}"
        exists = catalog.tableExists(name)
        if exists and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        schema = StructType.fromJson(self.version().schema)
        if self.day_column:
            self._register_days(name, schema)
        elif exists:
            location = self._literal(self.location())
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {location}", {"name": name}
            )
        else:
            location = files.qualify_path(self.spark, self.location())
            return catalog.createTable(name, location, self.file_format, schema)
        catalog.refreshTable(name)
        return self.spark.table(name)

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories from earlier or failed writes. Call only between writes."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        folders = files.list_names(self.spark, f"{self.path}/data")
        if _UNPARTITIONED_KEY not in version.folders:
            folders = [
                path
                for root in folders
                for path in self._days_in(root).values() or [root]
            ]
        referenced = set(version.folders.values())
        return [
            f"{self.path}/data/{folder}"
            for folder in folders
            if folder not in referenced
        ]

    def _literal(self, path: str) -> str:
        escaped = (
            files.qualify_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        return f"'{escaped}'"

    def _register_days(self, name: str, schema: StructType) -> None:
        """Register partitions on a staging table first, so queries never see a partial table."""
        data_dir = f"{self.path}/data"
        sql_args = {"name": name, "draft": f"{name}_{uuid.uuid4().hex}"}
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:draft) ({schema.toNullable().toDDL()}) "
            f"USING {self.file_format} PARTITIONED BY ({self.day_column}) "
            f"LOCATION {self._literal(data_dir)}",
            sql_args,
        )
        partitions = " ".join(
            f"PARTITION ({self.day_column} = '{day}') LOCATION {self._literal(f'{data_dir}/{folder}')}"
            for day, folder in self.version().folders.items()
        )
        if partitions:
            self.spark.sql(f"ALTER TABLE IDENTIFIER(:draft) ADD {partitions}", sql_args)
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_args)
        self.spark.sql(
            "ALTER TABLE IDENTIFIER(:draft) RENAME TO IDENTIFIER(:name)", sql_args
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _publish(
        self,
        base: Version,
        df: DataFrame,
        retained: dict[str, str],
        metadata: Mapping[str, Any] | None,
    ) -> None:
        if retained:
            check_type_compatibility(StructType.fromJson(base.schema), df.schema)
        written = self._write(df)
        if conflicts := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"rows lie outside the days being replaced: {', '.join(conflicts)}"
            )
        schema = df.schema.jsonValue()
        version = Version(
            base.number + 1, schema, retained | written, dict(metadata or {})
        )
        manifest_path = self._version_file(version.number)
        files.create_text(self.spark, manifest_path, json.dumps(asdict(version)))

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = f"write=w{uuid.uuid4().hex}"
        output_path = f"{self.path}/data/{folder}"
        if not self.day_column:
            df.write.format(self.file_format).save(output_path)
            return {_UNPARTITIONED_KEY: folder}
        writer = df.hint("rebalance", self.day_column).write.partitionBy(
            self.day_column
        )
        writer.format(self.file_format).save(output_path)
        return self._days_in(folder)

    def _days_in(self, folder: str) -> dict[str, str]:
        names = files.list_names(self.spark, f"{self.path}/data/{folder}")
        return {name.partition("=")[2]: f"{folder}/{name}" for name in names}
