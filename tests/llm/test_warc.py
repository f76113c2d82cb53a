"""Tests for the WARC format, the data source and its filter pushdown, and page archive round trips."""

import gzip
import io
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.functions import length

from skyledger.llm.queries import archived_pages
from skyledger.llm.warc_format import encode_record, read_records
from skyledger.llm.warc_source import WarcReader, read_warc, write_warc
from skyledger.llm.web_archive import archive_pages, restore_pages
from tests.comparing import assert_rows, get_physical_plan, rows_of
from tests.llm.corpora import generate_text, run_reference_sql, with_conflicting_columns
from tests.samples import table

RANDOM_BYTES = random.Random(1).randbytes(200_000)
BLOCKS = [
    b"",
    encode_record({"WARC-Type": "nested"}, b"inner", False),
    RANDOM_BYTES,
    b"last",
]
RECORD_ENCODERS = {
    "plain": lambda headers, block: encode_record(headers, block, compress=False),
    "stated lengths": encode_record,
    "other gzip": lambda headers, block: gzip.compress(
        encode_record(headers, block, False)
    ),
}


def make_archive(encoding):
    return b"".join(
        RECORD_ENCODERS[encoding]({"WARC-Type": f"t{n}"}, block)
        for n, block in enumerate(BLOCKS)
    )


def make_pages_df(spark, rows):
    records = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    return table(spark, "page_id BIGINT, url STRING, html STRING", records)


class ByteCountingStream(io.BytesIO):
    taken = 0

    def read(self, size=-1):
        data = super().read(size)
        self.taken += len(data)
        return data


@pytest.mark.parametrize("form", RECORD_ENCODERS)
def test_blocks_round_trip_and_filtered_blocks_are_skipped(form):
    assert [
        r[2] for r in read_records(io.BytesIO(make_archive(form)), lambda _: True)
    ] == BLOCKS
    stream = ByteCountingStream(make_archive(form))
    blocks = [
        r[2] for r in read_records(stream, lambda headers: headers["warc-type"] != "t2")
    ]
    assert blocks == [*BLOCKS[:2], None, b"last"]
    assert (stream.taken < len(RANDOM_BYTES) / 4) == (form != "other gzip")


@pytest.mark.parametrize("form", RECORD_ENCODERS)
@pytest.mark.parametrize("wanted", [True, False])
def test_corrupt_archive_raises_value_error(form, wanted):
    # Simulate corruption: a truncated file, trailing garbage, and whole-file gzip compression.
    for data in (
        make_archive(form)[:-1000],
        make_archive(form) + b"?",
        gzip.compress(make_archive("plain")),
    ):
        with pytest.raises(ValueError, match="damaged"):
            list(read_records(io.BytesIO(data), lambda _: wanted))


def test_packs_files_into_partitions_and_ignores_in_progress_files(tmp_path):
    file_sizes = {
        "a.warc": 60,
        "b.warc.gz": 30,
        "c.warc": 500,
        "d.warc": 10,
        "e.warc.gz.open": 10,
    }
    for name, size in file_sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader({"path": str(tmp_path), "partitionBytes": "100"})
    assert [len(partition.paths) for partition in reader.partitions()] == [2, 1, 1]
    payload_filter = api.IsNotNull(("payload",))
    assert list(reader.pushFilters([payload_filter, api.EqualTo(("date",), "x")])) == [
        payload_filter
    ]


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    records_df = spark.range(0, 60, numPartitions=2).selectExpr(
        "element_at(array('request', 'response', NULL), int(id % 3 + 1)) AS record_type",
        "string(id) AS record_id",
        "IF(id % 5 = 0, NULL, concat('https://site', id % 4, '.example/')) AS target_uri",
        "repeat('x', int(id)) AS payload",
    )
    archive_dir = str(tmp_path / "an archive")
    write_warc(records_df, archive_dir, fileBytes=1000, compress=False)
    assert len(list((tmp_path / "an archive").glob("*.warc"))) > 4

    records_df = records_df.withColumn("content_length", length("payload"))
    conditions = [
        "record_type NOT IN ('request', 'other') AND target_uri IS NULL",
        "record_type = 'response' AND target_uri LIKE 'https://site%' AND content_length > 9",
    ]
    for condition in conditions:
        actual_df = read_warc(spark, archive_dir, condition, partitionBytes=4000)
        expected_df = records_df.filter(condition)
        assert (
            actual_df.filter("record_id = '10'").count()
            == expected_df.filter("record_id = '10'").count()
        )
        assert rows_of(actual_df, "record_id") == rows_of(expected_df, "record_id")
    assert "response" not in get_physical_plan(actual_df).partition("BatchScan")[0]


def test_pages_round_trip_with_large_payloads_deduplicated(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    huge_html = generate_text(1, 300_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    responses = [
        (9, large_html),
        (9, large_html),
        *enumerate([small_html, small_html, None, "", huge_html, warc_like_html], 2),
    ]
    revisits = [(1, large_html), (1, large_html), (None, large_html)]
    url = "http://a.example/\r\nX: y"
    rows = [(n, None if n == 4 else url, html) for n, html in responses + revisits]
    archive_pages(
        with_conflicting_columns(make_pages_df(spark, rows), "payload", "original"),
        str(tmp_path),
    )

    restored_df = restore_pages(spark, str(tmp_path))[
        "page_id", "record_type", "refers_to", "payload"
    ]
    expected_responses = [
        (n, "response", None, (html or "").encode()) for n, html in responses
    ]
    assert_rows(
        restored_df,
        expected_responses + [(n, "revisit", 9, html.encode()) for n, html in revisits],
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert content.count(large_html.encode()) == 2 and b"\r\nX: y" not in content


def test_archives_empty_input_from_worker_thread(spark, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            archive_pages, make_pages_df(spark, []), str(tmp_path / "none")
        ).result()
    assert restore_pages(spark, str(tmp_path / "none")).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    result_df = archived_pages(spark, str(data_root / "sf0.01"))
    assert_rows(result_df, run_reference_sql("archived_pages", data_root / "sf0.01"))
