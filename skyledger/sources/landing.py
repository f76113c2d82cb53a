"""The landing zone: the service's documents as JSON Lines, partitioned by ingestion date.

Each line is the original reply body with a lineage metadata field prepended:

    {"_reply":{"reply_id":7,"location_id":3,"city":"Alfa","fetched_at":"..."}<TAB>,"name":...}

Every line remains valid JSON, documents can be filtered by `_reply.city`, and no fields or numeric
precision are lost to re-serialization. The data is not partitioned by city, because millions of
cities would produce millions of small files per day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    instr,
    lit,
    regexp_extract,
    replace,
    struct,
    substr,
    substring_index,
    to_json,
    trim,
    unix_millis,
    when,
)

from skyledger.operators.flatten import nest_current
from skyledger.sources import files
from skyledger.sources.datasets import FILE_STREAM_OPTIONS
from skyledger.sources.tables import DailyLog

_ORIGIN_SCHEMA = (
    "reply_id BIGINT, location_id BIGINT, city STRING, fetched_at TIMESTAMP"
)
_ORIGIN_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_LINE_PREFIX = '{"_reply":'
# A tab is a safe delimiter: JSON parsers treat it as whitespace, and strings must escape it.
_DELIMITER = "\t"
_BACKFILL_FOLDER = "adopted"


def parse_line_origin(line: Column) -> Column:
    """Parse a landed line's `_reply` metadata; null for documents from other writers."""
    origin_json = substr(
        substring_index(line, _DELIMITER, 1), lit(len(_LINE_PREFIX) + 1)
    )
    return when(
        line.startswith(_LINE_PREFIX),
        from_json(origin_json, _ORIGIN_SCHEMA, _ORIGIN_OPTIONS),
    )


def extract_line_document(line: Column) -> Column:
    """Extract the original JSON document from a landed line, without the `_reply` metadata."""
    payload_fields = substr(substring_index(line, _DELIMITER, -1), lit(2))
    return when(
        line.startswith(_LINE_PREFIX), concat(lit("{"), payload_fields)
    ).otherwise(line)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively stream the non-blank lines of all files under `path`, as `file` and `line`."""
    reader = spark.readStream.options(recursiveFileLookup="true", **FILE_STREAM_OPTIONS)
    lines = reader.text(path).select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )
    return lines.filter(trim("line") != "")


def land_raw_rows(raw_df: DataFrame, path: str) -> None:
    """Backfill a legacy raw table as JSON documents, partitioned by `loaded_at` in epoch millis.

    The backfill is atomic and requires an empty landing zone. Subsequent calls are no-ops.
    """
    spark = raw_df.sparkSession
    existing_names = files.list_names(spark, path)
    if _BACKFILL_FOLDER in existing_names:
        return
    if existing_names:
        raise ValueError(f"older rows must land first, but {path} is in use")
    staging_path = f"{path}_draft-{uuid.uuid4().hex}"
    documents = nest_current(raw_df, unix_millis("loaded_at").alias("load"))
    documents.hint("rebalance", "load").write.partitionBy("load").json(staging_path)
    files.make_folder(spark, path)
    files.commit_staged_path(spark, staging_path, f"{path}/{_BACKFILL_FOLDER}")


def extract_original_load(file_path: Column) -> Column:
    """Extract the `load` partition value of a file written by `land_raw_rows`; otherwise null."""
    return regexp_extract(
        file_path, f"/{_BACKFILL_FOLDER}/load=(-?[0-9]+)/[^/]+$", 1
    ).try_cast("bigint")


class LandingFolder(DailyLog):
    """Table of landed replies, exposing each JSON document as the string column `payload`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_ORIGIN_SCHEMA}, ingest_day STRING, payload STRING"
        super().__init__(spark, path, schema, "ingest_day", "text")

    def _encode(self, df: DataFrame) -> DataFrame:
        origin = struct("reply_id", "location_id", "city", "fetched_at")
        payload_fields = substr("payload", instr("payload", "{") + 1)
        # Safe to strip: in valid JSON, literal line breaks and tabs only occur between tokens.
        for whitespace in "\t\r\n":
            payload_fields = replace(payload_fields, lit(whitespace))
        line = concat(
            lit(_LINE_PREFIX),
            to_json(origin, _ORIGIN_OPTIONS),
            lit(_DELIMITER),
            when(col("payload").contains('"'), ",").otherwise(" "),
            payload_fields,
        )
        return df.select(line.alias("value"), "ingest_day")

    def _scan(self, partition_dirs: list[str]) -> DataFrame:
        reader = self.spark.read.schema("value STRING, ingest_day STRING")
        lines = reader.option("basePath", self.path).text(partition_dirs)
        return lines.select(
            parse_line_origin(col("value")).alias("origin"),
            "ingest_day",
            extract_line_document(col("value")).alias("payload"),
        ).select("origin.*", "ingest_day", "payload")
