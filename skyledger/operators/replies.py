"""Parse service replies into typed documents and assign a reject reason to those that fail."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from skyledger.functions.documents import (
    prevent_inlining,
    is_json_object,
    parse_json_strict,
)
from skyledger.operators.joins import join_lookup
from skyledger.schemas import CURRENT_LAYOUT, FORECAST_LAYOUT

HTTP_OK = 200

# Maximum size of the duplicate-reply bitmap in 64-bit words, regardless of the input size.
_BITMAP_WORDS = 1 << 21


@dataclass(frozen=True)
class Feed:
    """The name, document schema and replies dataset of one of the two weather feeds."""

    name: str
    layout: str
    dataset: str


CURRENT_FEED = Feed("current", CURRENT_LAYOUT, "current_replies")
FORECAST_FEED = Feed("forecast", FORECAST_LAYOUT, "forecast_replies")
FEEDS = (CURRENT_FEED, FORECAST_FEED)


def union_feeds(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the per-feed DataFrames, adding a `feed` column that identifies the source."""
    tagged = (df.withColumn("feed", lit(feed.name)) for feed, df in tables.items())
    return reduce(DataFrame.unionByName, tagged)


def filter_listed_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep the rows whose `location_id` appears in `locations`."""
    return join_lookup(
        df, locations.select("location_id"), ["location_id"], "left_semi"
    )


def deduplicate_replies(
    replies: DataFrame, bitmap_words: int = _BITMAP_WORDS
) -> DataFrame:
    """Return the distinct rows of `replies`, shuffling only the bodies of possible duplicates.

    A scan of just `reply_id` flags duplicate ids in a bounded-size bitmap. False positives from
    hash collisions are also shuffled but do not affect the result. `replies` is read more than once.
    """
    id_hash = xxhash64("reply_id")
    word_index = pmod(id_hash, lit(bitmap_words)).alias("_word")
    bit_index = shiftrightunsigned(id_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    duplicate_ids = replies.groupBy("reply_id").count().filter(col("count") > 1)
    bitmap = duplicate_ids.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))

    joined = replies.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_flagged = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
    unique, candidates = (
        joined.filter(condition).select(replies.columns)
        for condition in (~is_flagged, is_flagged)
    )
    return unique.union(candidates.distinct())


def parse_replies(replies: DataFrame, schema: str) -> DataFrame:
    """Add the parsed `document`, and a reject `reason` for rows where it is null.

    The reason is the first match among `no_reply`, `http_error`, `empty_body`, `malformed` and
    `mistyped`. Valid bodies are parsed once; invalid ones twice, to distinguish the last two.
    """
    status, body = col("status"), col("body")
    document = prevent_inlining(
        when(status == HTTP_OK, parse_json_strict(body, schema))
    )
    reason = (
        when(col("document").isNotNull(), None)
        .when(status.isNull(), "no_reply")
        .when(status != HTTP_OK, "http_error")
        .when(body.isNull() | (body == ""), "empty_body")
        .when(is_json_object(body), "mistyped")
        .otherwise("malformed")
    )
    return replies.withColumn("document", document).withColumn("reason", reason)


def parse_replies_for_cache(replies: DataFrame, feed: Feed) -> DataFrame:
    """Apply `parse_replies` and null out `body` where a `document` exists, to avoid caching both."""
    parsed = parse_replies(replies, feed.layout)
    return parsed.withColumn("body", when(col("document").isNull(), col("body")))


def extract_documents(parsed: DataFrame) -> DataFrame:
    """Select the reply metadata and document fields from the valid rows of `parse_replies`."""
    valid = parsed.filter(col("document").isNotNull())
    return valid.select("reply_id", "location_id", "fetched_at", "document.*")


def parse_valid_documents(replies: DataFrame, feed: Feed) -> DataFrame:
    """Return the documents from HTTP 200 replies whose body matches the feed's schema."""
    return extract_documents(
        parse_replies(replies.filter(col("status") == HTTP_OK), feed.layout)
    )
