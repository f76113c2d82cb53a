"""Python data source that provides the `warc` format for `spark.read` and `DataFrame.write`.

Files are packed into partitions by size. Predicates on the record type and other header columns are
pushed down and evaluated on the header alone, so the payloads of filtered-out records are neither
read nor decompressed. Paths may be on any filesystem that Arrow supports.
"""

from __future__ import annotations

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.warc_format import BLANK_LINE, encode_record, read_records
from skyledger.sources.files import qualify_path

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}

# `headers` holds all other fields, keyed by lowercase name. The block is `http_head` + `payload`.
_WRITE_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in HEADER_COLUMNS),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)
_READ_SCHEMA = pa.schema(
    [
        *_WRITE_SCHEMA,
        ("content_length", pa.int64()),
        ("file", pa.string()),
        ("offset", pa.int64()),
    ]
)
_COLUMN_TO_HEADER = {column: field.lower() for column, field in HEADER_COLUMNS.items()}
_COLUMN_TO_HEADER["content_length"] = "content-length"

_COMPARISONS: dict[type, Callable] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, values: value in values
    or (None if None in values else False),
}

_BATCH_BYTES = 8 * 1024**2
_FILE_BYTES = 128 * 1024**2


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _get_column_value(headers: Mapping[str, str], name: str) -> str | int | None:
    value = headers.get(_COLUMN_TO_HEADER[name])
    return int(value) if name == "content_length" else value


def _evaluate_predicate(
    predicate: api.Filter, headers: Mapping[str, str]
) -> bool | None:
    """Evaluate a pushed-down predicate on a record's headers using SQL three-valued logic."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_predicate(predicate.child, headers)
        return None if child_result is None else not child_result
    value = _get_column_value(headers, predicate.attribute[0])
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


@dataclass
class _FilePartition(api.InputPartition, api.WriterCommitMessage):
    paths: list[str]


class WarcReader(api.DataSourceReader):
    """WARC reader. Options: `path`, `payload` (false reads headers only) and `partitionBytes`."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._with_payload = options.get("payload", "true").lower() == "true"
        self._partition_bytes = int(options.get("partitionBytes", _FILE_BYTES))
        self._conditions: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        for predicate in filters:
            base_predicate = (
                predicate.child if isinstance(predicate, api.Not) else predicate
            )
            is_supported = type(base_predicate) in (
                *_COMPARISONS,
                api.IsNull,
                api.IsNotNull,
            )
            if is_supported and base_predicate.attribute[0] in _COLUMN_TO_HEADER:
                self._conditions.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[_FilePartition]:
        filesystem, root = _resolve_filesystem(self._path)
        file_infos = [filesystem.get_file_info(root)]
        if not file_infos[0].is_file:
            file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        partitions = [_FilePartition([])]
        current_bytes = 0
        for file in sorted(file_infos, key=lambda info: info.path):
            if file.is_file and file.base_name.endswith((".warc", ".warc.gz")):
                if current_bytes and current_bytes + file.size > self._partition_bytes:
                    partitions.append(_FilePartition([]))
                    current_bytes = 0
                partitions[-1].paths.append(file.path)
                current_bytes += file.size
        return partitions

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            batch_bytes += 2048 + len(row["payload"] or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)

    def _accepts(self, headers: Mapping[str, str]) -> bool:
        return all(
            _evaluate_predicate(predicate, headers) for predicate in self._conditions
        )

    def _rows(self, path: str) -> Iterator[dict]:
        with io.BufferedReader(
            _resolve_filesystem(self._path)[0].open_input_file(path), 256 * 1024
        ) as stream:
            records = read_records(
                stream, lambda headers: self._with_payload and self._accepts(headers)
            )
            for offset, headers, block in records:
                if block is None and (self._with_payload or not self._accepts(headers)):
                    continue
                row = {
                    name: _get_column_value(headers, name) for name in _COLUMN_TO_HEADER
                }
                row["headers"] = [
                    (k, v)
                    for k, v in headers.items()
                    if k not in _COLUMN_TO_HEADER.values()
                ]
                if block and (row["content_type"] or "").startswith("application/http"):
                    http_header, separator, block = block.partition(BLANK_LINE)
                    row["http_head"] = http_header + separator
                yield row | {"payload": block, "file": path, "offset": offset}


class WarcWriter(api.DataSourceArrowWriter):
    """WARC writer. Options: `path`, `compress` and `fileBytes` (the file rollover threshold).

    Files keep an `.open` suffix until the whole job commits, so readers never see output from
    failed or duplicate task attempts.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._compress = options.get("compress", "true").lower() == "true"
        self._file_bytes = int(options.get("fileBytes", _FILE_BYTES))

    def _encode(self, row: dict) -> bytes:
        headers = {field: row.get(column) for column, field in HEADER_COLUMNS.items()}
        block = (row.get("http_head") or b"") + (row.get("payload") or b"")
        return encode_record(
            headers | dict(row.get("headers") or ()), block, self._compress
        )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _FilePartition:
        filesystem, out_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(out_dir)
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        message = _FilePartition([])
        for first_record in records:
            message.paths.append(
                f"{out_dir}/{uuid.uuid4().hex}.warc{'.gz' * self._compress}.open"
            )
            with filesystem.open_output_stream(
                message.paths[-1], None, _BATCH_BYTES
            ) as stream:
                bytes_written = stream.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += stream.write(record)
        return message

    def commit(self, messages: list[_FilePartition]) -> None:
        filesystem, out_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(out_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path, path.removesuffix(".open"))


class WarcDataSource(api.DataSource):
    """Data source for WARC files, with one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_READ_SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only added to; write a replacement to a new folder"
            )
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Register the `warc` format with a session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python data sources via the thread's active session, which new threads lack.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: object
) -> DataFrame:
    """Read records from a file, or recursively from a directory's `.warc` and `.warc.gz` files.

    Only `where` is pushed down, not later filters: Spark 4.1 caches the filters it last pushed to
    a Python data source and would apply them to every other use of the same DataFrame.
    """
    register(spark)
    records = (
        spark.read.format("warc").options(**options).load(qualify_path(spark, path))
    )
    # Pushdown barrier: this predicate is always true, but the optimizer moves no filter past it.
    return records.where(where).where(spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append `records` to a directory as WARC files. Missing and null columns are omitted."""
    spark = records.sparkSession
    register(spark)
    fields = (
        field
        for field in from_arrow_schema(_WRITE_SCHEMA)
        if field.name in records.columns
    )
    typed = records.select(*(col(field.name).cast(field.dataType) for field in fields))
    typed.write.format("warc").options(**options).mode("append").save(
        qualify_path(spark, path)
    )
