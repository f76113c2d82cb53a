"""Raw table maintenance: schema evolution, compaction and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit

from skyledger.operators.flatten import flatten_current
from skyledger.runtime import new_work_path
from skyledger.schemas import RAW_SCHEMA, RAW_COLUMNS
from skyledger.sources.datasets import read_dataset
from skyledger.sources.layer_tables import RawTable
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import (
    append_with_schema_evolution,
    read_with_schema_evolution,
)

# Fields that the API added after the raw schema was defined.
ADDED_COLUMNS = ("gust", "sea_level", "grnd_level")


def to_extended_raw_rows(payloads: DataFrame) -> DataFrame:
    """Flatten payloads into raw rows with `ADDED_COLUMNS`, using `fetched_at` as `loaded_at`."""
    flattened_df = flatten_current(
        payloads, (*RAW_COLUMNS, "fetched_at", *ADDED_COLUMNS)
    )
    return flattened_df.withColumnRenamed("fetched_at", "loaded_at")


def deduplicate_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw rows, keeping the earliest `loaded_at` and counting occurrences in `copies`.

    Counts from a previous compaction are included in the total.
    """
    copies = coalesce("copies", lit(1)) if "copies" in raw_df.columns else lit(1)
    return raw_df.groupBy(raw_df.drop("loaded_at", "copies").columns).agg(
        F.min("loaded_at").alias("loaded_at"), F.sum(copies).alias("copies")
    )


def compact(table: SnapshotTable | RawTable) -> SnapshotTable | RawTable:
    """Atomically rewrite a stored raw table without duplicates."""
    if isinstance(table, SnapshotTable):
        return table.replace(deduplicate_raw_rows(table.read()))
    latest_load = table.loads().agg(F.max("load")).first()[0]
    metadata = {"through": latest_load, "without": table.withdrawn.loads()}
    table.compacted.replace(deduplicate_raw_rows(table.read(latest_load)), metadata)
    return table


def export_json(raw_df: DataFrame, path: str) -> SnapshotTable:
    """Overwrite the export at `path` with one UTF-8 JSON line per raw row, omitting null columns.

    Downstream systems should read from the returned table's `location()`.
    """
    export_table = SnapshotTable(raw_df.sparkSession, path, file_format="json")
    return export_table.replace(raw_df.select(*RAW_COLUMNS))


def read_export(export_table: SnapshotTable) -> DataFrame:
    """Parse an export back into raw columns, keeping each JSON line as `document`."""
    lines_df = export_table.spark.read.text(export_table.location())
    parsed = from_json("value", RAW_SCHEMA, {"mode": "FAILFAST"})
    return lines_df.select(parsed.alias("row"), col("value").alias("document")).select(
        "row.*", "document"
    )


def evolve_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table, append the landed documents with three new columns and read it back."""
    path = new_work_path(spark, "evolved_raw")
    append_with_schema_evolution(read_dataset(spark, data_dir, "raw_readings"), path)
    append_with_schema_evolution(
        to_extended_raw_rows(read_dataset(spark, data_dir, "landed_payloads")), path
    )
    evolved_df = read_with_schema_evolution(spark, path)
    return evolved_df.select(
        "id", "dt", "loaded_at", "weather_id", "temp", *ADDED_COLUMNS
    )


def compact_raw_layer(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write a copy of the raw table, compact it and return the deduplicated rows."""
    table = SnapshotTable(spark, path or new_work_path(spark, "compacted_raw"))
    return compact(table.replace(read_dataset(spark, data_dir, "raw_readings"))).read()


def export_readings_json(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the raw table as JSON Lines and read the export back."""
    raw_df = read_dataset(spark, data_dir, "raw_readings")
    exported_df = read_export(
        export_json(raw_df, path or new_work_path(spark, "export"))
    )
    return exported_df.select("id", "dt", "name", "temp", "description", "document")
