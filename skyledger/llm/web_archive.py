"""Archive pages to WARC files with payload deduplication, and restore them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    when,
)

from skyledger.llm.warc_source import read_warc, write_warc
from skyledger.llm.workspace import scratch_tables
from skyledger.operators.joins import join_lookup
from skyledger.runtime import materialize

_PAGE_ID_HEADER = "page-id"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from page id and payload digest so revisits can reference it."""
    md5_hex = md5(concat_ws(" ", page_id.cast("string"), "payload_digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to the directory `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the others as revisits that refer to it. Rows tied on that id
    are all responses and share a record id; a null id ranks lowest. Null `html` is treated as
    empty, a null `url` becomes `about:blank`, and other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    page_id = col("page_id")
    digest = concat(lit("sha1:"), sha1(payload)).alias("payload_digest")
    pages = pages.select(
        page_id.cast("bigint"), "url", payload.alias("payload"), digest
    )
    duplicates = (
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max(page_id).alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    original_id = col("original")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(page_id)
    profile = when(is_revisit, _REVISIT_PROFILE)
    headers = {_PAGE_ID_HEADER: page_id.cast("string"), "WARC-Profile": profile}
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    with scratch_tables(pages.sparkSession, "web-archive") as write_table:
        records = join_lookup(
            pages, write_table(duplicates), ["payload_digest"], "left"
        ).select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id(page_id).alias("record_id"),
            lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            coalesce("url", lit("about:blank")).alias("target_uri"),
            "payload_digest",
            when(is_revisit, _record_id(original_id)).alias("refers_to"),
            lit("application/http; msgtype=response").alias("content_type"),
            map_from_arrays(lit(list(headers)), array(*headers.values())).alias(
                "headers"
            ),
            format_string(_HTTP_HEADER_TEMPLATE, length("payload")).alias("http_head"),
            when(~is_revisit, col("payload")).alias("payload"),
        )
        write_warc(records, path)


def restore_pages(spark: SparkSession, path: str, **derived_cols: Column) -> DataFrame:
    """Read each archived page's `page_id`, `url`, `record_type`, `payload` and `refers_to` page id.

    Revisits resolve to their response's payload, or to nulls if the response is not under `path`.
    If given, `derived_cols` expressions over `payload` replace that column, which keeps the raw
    payloads out of the join.
    """
    page_id = col("headers")[_PAGE_ID_HEADER].cast("bigint").alias("page_id")
    page_cols = (page_id, col("target_uri").alias("url"), "record_type")
    content = derived_cols or {"payload": col("payload")}

    responses = read_warc(spark, path, "record_type = 'response'")
    responses = materialize(
        responses.withColumns(content).select(*page_cols, "record_id", *content)
    )
    revisits = read_warc(spark, path, "record_type = 'revisit'", payload=False)
    revisits = revisits.select(*page_cols, col("refers_to").alias("record_id"))
    originals = responses.select(
        "record_id", col("page_id").alias("refers_to"), *content
    )
    resolved = join_lookup(
        revisits, originals.dropDuplicates(["record_id"]), ["record_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")
