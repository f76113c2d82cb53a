"""Readers for the input datasets, each a file or directory named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import DATASET_SCHEMAS, RAW_READINGS_SCHEMA
from skyledger.sources import files
from skyledger.sources.history_table import read_history
from skyledger.sources.layer_tables import RawTable

FILE_STREAM_OPTIONS = {
    # Split a backlog into micro-batches of this size so that a restart reprocesses only one.
    "maxBytesPerTrigger": str(512 * 1024**3),
    # By default Spark skips files more than a week older than the newest one it has seen.
    "maxFileAge": "36500d",
}


def dataset_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of an input dataset, using `file_format` as the extension."""
    return f"{data_dir.rstrip('/')}/{name}.{file_format}"


def read_raw_readings(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the raw columns and `loaded_at` from a `RawTable` or a plain table.

    A plain table must contain every column, since a missing one would be read as nulls and
    silently produce incorrect results.
    """
    readings = spark.read.load(path, file_format, RAW_READINGS_SCHEMA)
    if (raw_table := RawTable(spark, path, file_format)).has_loads():
        return raw_table.read().select(readings.drop("load").columns)
    if missing := set(readings.columns) - set(
        spark.read.load(path, file_format).columns
    ):
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return readings


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an input dataset with its declared schema. Also supports tables written by the jobs."""
    path = dataset_path(data_dir, name, file_format)
    if name == "forecast_history":
        return read_history(spark, path, file_format)
    if name == "raw_readings":
        return read_raw_readings(spark, path, file_format)
    return spark.read.load(path, file_format, DATASET_SCHEMAS[name])


def stream_table(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table as a streaming file source."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so match a single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return spark.readStream.load(path, file_format, schema, **FILE_STREAM_OPTIONS)


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input dataset as a stream with its declared schema."""
    return stream_table(spark, dataset_path(data_dir, name), DATASET_SCHEMAS[name])
