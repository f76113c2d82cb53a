"""Incremental loads for the raw and trusted layers.

Each load is a file stream into Spark's transactional file sink, with its own checkpoint inside the
table directory. A run processes only new files, and a restart neither loses nor duplicates rows.
The `start_*` functions return active queries, which keep running if given a trigger interval; the
`load_*` functions process the available data and return, for use under a scheduler.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, when
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.documents import (
    prevent_inlining,
    is_json_object,
    parse_json_strict,
)
from skyledger.functions.times import Period, utc_date
from skyledger.operators.flatten import flatten_current, to_trusted
from skyledger.quality.readings import failed_rules
from skyledger.runtime import new_work_path
from skyledger.schemas import CURRENT_LAYOUT, RAW_SCHEMA, RAW_COLUMNS, TRUSTED_SCHEMA
from skyledger.sources.datasets import dataset_path, stream_table
from skyledger.sources.landing import extract_original_load, stream_lines
from skyledger.sources.layer_tables import AddedColumns, RawTable, WithdrawnLoads
from skyledger.streaming.running import finish, resumable

# The trusted table is partitioned by the UTC day of the measurement and by the source raw load.
# `load` is 0 if the raw table does not track loads.
_STORED_TRUSTED_SCHEMA = f"{TRUSTED_SCHEMA}, date DATE, load BIGINT"
_CORRUPT_RECORDS_SCHEMA = "file STRING, line STRING, reason STRING"
# Name of the raw load's observed metric that lists backfilled loads with corrupt records.
_FLAWED = "flawed"


def _rejects_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_rejects"


def _exclude_validated_loads(
    lines_df: DataFrame, raw_query: StreamingQuery
) -> DataFrame:
    """Filter out backfilled loads in which the finished `raw_query` found no corrupt records.

    Their files are pruned and never opened. Backfilled rows land first and all at once, so a run
    that processed batch 0 has seen them all. A resumed run has not, so it excludes nothing.
    """
    batches = [batch for batch in raw_query.recentProgress if batch.numInputRows]
    if not batches or batches[0].batchId != 0:
        return lines_df
    corrupt_loads = {
        load for batch in batches for load in batch.observedMetrics[_FLAWED]["loads"]
    }
    original_load = extract_original_load(col("file"))
    return lines_df.filter(
        original_load.isNull() | original_load.isin(sorted(corrupt_loads))
    )


def start_raw_load(
    spark: SparkSession,
    landing_path: str,
    raw_path: str,
    every: str | None = None,
    file_format: str = "parquet",
    add_columns: Sequence[str] = (),
) -> list[StreamingQuery]:
    """Start flattening landed documents into the raw table and quarantining corrupt records.

    `add_columns` lists extra document fields, such as `gust`. Once added, they are stored by all
    subsequent raw and trusted loads.

    Without `every`, a table's initial load finishes before the rejects query starts, so that
    backfilled loads are parsed a second time only if they contain corrupt records.
    """
    line = col("line")
    table = RawTable(spark, raw_path, file_format)
    document = prevent_inlining(parse_json_strict(line, CURRENT_LAYOUT))
    lines_df = stream_lines(spark, landing_path).withColumn("document", document)
    columns = list(dict.fromkeys([*RAW_COLUMNS, *table.added.names(), *add_columns]))
    original_load = extract_original_load(col("file"))
    is_corrupt = col("document").isNull()
    load = coalesce(original_load, table.current_load()).alias("load")
    observed_df = lines_df.observe(
        _FLAWED, collect_set(when(is_corrupt, original_load)).alias("loads")
    )
    raw_df = flatten_current(observed_df.select("document.*", load), [*columns, "load"])
    table.added.record(RAW_SCHEMA, raw_df.drop("load"))

    is_initial_batch_load = not every and not table.has_loads()
    raw_query = (
        resumable(raw_df, raw_path, every)
        .partitionBy("load")
        .start(raw_path, file_format)
    )
    if is_initial_batch_load:
        finish(raw_query)
        lines_df = _exclude_validated_loads(lines_df, raw_query)

    reason = (
        when(is_json_object(line), "mistyped").otherwise("malformed").alias("reason")
    )
    corrupt_df = lines_df.filter(is_corrupt).select("file", line, reason)
    rejects_path = _rejects_path(raw_path)
    return [
        raw_query,
        resumable(corrupt_df, rejects_path, every).start(rejects_path, "parquet"),
    ]


def start_trusted_load(
    spark: SparkSession,
    raw_path: str,
    trusted_path: str,
    every: str | None = None,
    file_format: str = "parquet",
    validate: bool = False,
) -> list[StreamingQuery]:
    """Start loading raw rows into the trusted table, renaming columns and converting epoch times.

    With `validate`, rows that fail a data quality rule are quarantined instead.
    """
    table = RawTable(spark, raw_path, file_format)
    raw_df = table.withdrawn.leave_out(
        stream_table(spark, raw_path, table.layout(), file_format)
    )
    valid_df = raw_df.filter(failed_rules() == "") if validate else raw_df
    day = utc_date(col("dt")).alias("date")
    load = coalesce("load", lit(0)).alias("load")
    trusted_df = to_trusted(valid_df, *map(col, table.added.names()), day, load)
    AddedColumns(spark, trusted_path).record(_STORED_TRUSTED_SCHEMA, trusted_df)
    # Late data spans many date partitions. Rebalance so tasks don't all write small files to each.
    writer = resumable(trusted_df.hint("rebalance", "date"), trusted_path, every)
    queries = [writer.partitionBy("date", "load").start(trusted_path, file_format)]
    if validate:
        invalid_df = raw_df.withColumn("failed_rules", failed_rules()).filter(
            col("failed_rules") != ""
        )
        rejects_path = _rejects_path(trusted_path)
        queries.append(
            resumable(invalid_df, rejects_path, every).start(rejects_path, "parquet")
        )
    return queries


def load_raw(
    spark: SparkSession, landing_path: str, raw_path: str, **options: Any
) -> None:
    """Load the documents that have landed since the last run; see `start_raw_load`."""
    finish(*start_raw_load(spark, landing_path, raw_path, **options))


def load_trusted(
    spark: SparkSession, raw_path: str, trusted_path: str, **options: Any
) -> None:
    """Load the rows appended to the raw table since the last run; see `start_trusted_load`."""
    finish(*start_trusted_load(spark, raw_path, trusted_path, **options))


def read_raw(
    spark: SparkSession, raw_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the raw table's stored columns; use `RawTable.read` to include each row's load time."""
    return RawTable(spark, raw_path, file_format).loads().drop("load")


def read_quarantined(spark: SparkSession, trusted_path: str) -> DataFrame:
    """Read the raw rows that failed validation in the trusted load, with their `failed_rules`."""
    reader = spark.read.schema(f"{RAW_SCHEMA}, failed_rules STRING, load BIGINT")
    quarantined_df = reader.parquet(_rejects_path(trusted_path))
    return WithdrawnLoads(spark, trusted_path).leave_out(quarantined_df).drop("load")


def read_corrupt_records(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read the landed lines that the raw load failed to parse, as `file`, `line` and `reason`."""
    return spark.read.schema(_CORRUPT_RECORDS_SCHEMA).parquet(_rejects_path(raw_path))


def scan_trusted(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    with_load: bool = False,
) -> DataFrame:
    """Scan the trusted table, including the UTC `date` partition column and optionally `load`."""
    stored_df = spark.read.load(
        path, file_format, AddedColumns(spark, path).after(_STORED_TRUSTED_SCHEMA)
    )
    trusted_df = WithdrawnLoads(spark, path).leave_out(stored_df)
    return trusted_df if with_load else trusted_df.drop("load")


def read_trusted(
    spark: SparkSession,
    path: str,
    period: Period | None = None,
    file_format: str = "parquet",
    with_load: bool = False,
) -> DataFrame:
    """Read the trusted table, pruning partitions to `period` if given."""
    df = scan_trusted(spark, path, file_format, with_load)
    if period:
        df = df.filter((col("date") >= period.start) & (col("date") < period.end))
    return df.drop("date")


def stream_trusted(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream the trusted table, including the UTC `date` partition column."""
    df = stream_table(spark, path, _STORED_TRUSTED_SCHEMA, file_format)
    return WithdrawnLoads(spark, path).leave_out(df).drop("load")


def load_trusted_layer(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the raw readings into the trusted table and return that table."""
    path = path or new_work_path(spark, "trusted")
    load_trusted(spark, dataset_path(data_dir, "raw_readings"), path)
    return read_trusted(spark, path)
