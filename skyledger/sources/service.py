"""Build weather service requests and send them from the executors."""

from __future__ import annotations

import http.client
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import NamedTuple, Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    url_encode,
    when,
    xxhash64,
)

from skyledger.operators.joins import join_lookup
from skyledger.operators.replies import CURRENT_FEED, FORECAST_FEED
from skyledger.runtime import materialize
from skyledger.sources import files
from skyledger.sources.datasets import read_dataset
from skyledger.sources.tables import append, empty_table

CURRENT_ENDPOINT = "weather"
FORECAST_ENDPOINT = "forecast"
ENDPOINTS = (CURRENT_ENDPOINT, FORECAST_ENDPOINT)
FEED_ENDPOINTS = {CURRENT_FEED: CURRENT_ENDPOINT, FORECAST_FEED: FORECAST_ENDPOINT}

# Takes a request and a timeout in seconds. Returns status and body, or raises OSError.
Transport = Callable[[str, float], tuple[int, str]]
# Creates the transport that a task uses for a batch of requests.
TransportFactory = Callable[[pd.DataFrame], Transport]

_RESPONSES_SCHEMA = "request STRING, fetched_at TIMESTAMP, status INT, body STRING"
_ATTEMPTS_SCHEMA = f"feed STRING, location_id BIGINT, {_RESPONSES_SCHEMA}, attempt INT, is_last BOOLEAN"
_REPLIES_PER_ARROW_BATCH = 256


def build_request_path(endpoint: Column) -> Column:
    """Build a location's request path, URL-encoding each value and omitting nulls.

    The path contains neither the host nor the API key, so it is safe to store and log.
    """
    location_query = concat_ws(
        ",", *map(url_encode, ("city", "state_code", "country_code"))
    )
    query_params = (
        concat(lit(f"{name}="), url_encode(name)) for name in ("units", "lang")
    )
    return concat_ws("&", concat(endpoint, lit("?q="), location_query), *query_params)


def build_location_requests(
    locations: DataFrame, endpoints: Sequence[str] = ENDPOINTS
) -> DataFrame:
    """Build one request per location and endpoint; defaults to current weather and forecast."""
    exploded = locations.withColumn("endpoint", explode(lit(list(endpoints))))
    return exploded.select(
        "location_id", "endpoint", build_request_path(col("endpoint")).alias("request")
    )


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests over HTTP(S). The API key is added here and never appears in a column."""

    base_url: str
    access_key: str = field(repr=False)
    key_parameter: str = "appid"

    def __call__(self, request: str, timeout: float) -> tuple[int, str]:
        encoded_key = urllib.parse.quote_plus(self.access_key)
        url = (
            f"{self.base_url.rstrip('/')}/{request}&{self.key_parameter}={encoded_key}"
        )
        try:
            status, content = self._get(url, timeout)
        except http.client.HTTPException as error:
            raise ConnectionError(type(error).__name__) from None
        body = content.decode(errors="replace")
        if encoded_key:
            # Redact the API key, since error pages often echo the request URL.
            body = body.replace(encoded_key, "***").replace(self.access_key, "***")
        return status, body

    @staticmethod
    def _get(url: str, timeout: float) -> tuple[int, bytes]:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read()


class Service(Protocol):
    """Common interface for the live and recorded weather services."""

    def route(
        self, requests: DataFrame, max_attempts: int
    ) -> tuple[DataFrame, TransportFactory]:
        """Return the requests, prepared for up to `max_attempts` each, and a transport factory."""


@dataclass(frozen=True)
class LiveService:
    """Calls the live service through a transport such as `HttpTransport`."""

    transport: Transport

    def route(
        self, requests: DataFrame, max_attempts: int
    ) -> tuple[DataFrame, TransportFactory]:
        return requests, lambda _: self.transport


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limit and retry settings. Each connection is a task with an equal share of the quota."""

    requests_per_minute: float = 3000
    connections: int = 16
    timeout_seconds: float = 10
    retries: int = 1
    retry_delay_seconds: float = 5
    # Approximate batch size. Replies are saved after each batch, limiting work lost on failure.
    requests_per_wave: int = 100_000


class Reply(NamedTuple):
    """The result of one attempt; status and body are null after a timeout."""

    fetched_at: datetime
    status: int | None
    body: str | None


class RateLimitedClient:
    """Client for one connection that spaces requests evenly and retries transient failures."""

    def __init__(self, transport: Transport, policy: FetchPolicy):
        self.transport = transport
        self.policy = policy
        self.interval = 60 * policy.connections / policy.requests_per_minute
        self.next_turn = time.monotonic() + self.interval

    def fetch_all(self, requests: list[str]) -> list[list[Reply]]:
        """Send all requests with retries and return each one's replies in attempt order."""
        replies = [[self._attempt(request)] for request in requests]
        for _ in range(self.policy.retries):
            retry_indices = [
                i
                for i, attempts in enumerate(replies)
                if self._may_pass(attempts[-1].status)
            ]
            if not retry_indices:
                break
            time.sleep(self.policy.retry_delay_seconds)
            for i in retry_indices:
                replies[i].append(self._attempt(requests[i]))
        return replies

    @staticmethod
    def _may_pass(status: int | None) -> bool:
        return status is None or status == 429 or status >= 500

    def _attempt(self, request: str) -> Reply:
        time.sleep(max(0.0, self.next_turn - time.monotonic()))
        self.next_turn = time.monotonic() + self.interval
        try:
            status, body = self.transport(request, self.policy.timeout_seconds)
        except OSError:
            status, body = None, None
        return Reply(datetime.now(timezone.utc), status, body)


def _call_service(
    requests: DataFrame, transport_factory: TransportFactory, policy: FetchPolicy
) -> DataFrame:
    """Send the requests and return one row per attempt, preserving `feed` and `location_id`."""

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key_columns = ["feed", "location_id", "request"]
        for batch in batches:
            for start in range(0, len(batch), _REPLIES_PER_ARROW_BATCH):
                chunk = batch.iloc[start : start + _REPLIES_PER_ARROW_BATCH]
                replies = RateLimitedClient(transport_factory(chunk), policy).fetch_all(
                    chunk["request"].tolist()
                )
                rows = (
                    (*request, *reply, attempt, attempt == len(attempts))
                    for request, attempts in zip(
                        chunk[key_columns].itertuples(index=False), replies
                    )
                    for attempt, reply in enumerate(attempts, 1)
                )
                columns = [*key_columns, *Reply._fields, "attempt", "is_last"]
                yield pd.DataFrame(rows, columns=columns).astype({"status": "Int32"})

    repartitioned = requests.repartition(policy.connections, "request", "location_id")
    return repartitioned.mapInPandas(fetch_partition, _ATTEMPTS_SCHEMA)


def _split_into_batches(
    requests: DataFrame, policy: FetchPolicy
) -> Iterator[DataFrame]:
    observation = Observation()
    pending = materialize(requests.observe(observation, count("*").alias("requests")))
    num_batches = math.ceil(observation.get["requests"] / policy.requests_per_wave)
    for batch_id in range(num_batches):
        yield pending.where(
            pmod(xxhash64("request", "location_id"), lit(num_batches)) == batch_id
        )


def _read_stored_responses(
    spark: SparkSession, folder: str, schema: str = _RESPONSES_SCHEMA
) -> DataFrame:
    if not files.list_names(spark, folder):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)


def read_stored_replies(requests: DataFrame, folder: str) -> DataFrame:
    """Read the replies to `requests` stored anywhere under `folder`, tagged with `endpoint`.

    `requests` is the output of `build_location_requests`.
    """
    replies = join_lookup(
        requests, _read_stored_responses(requests.sparkSession, folder), ["request"]
    )
    reply_id = xxhash64("location_id", "request", "fetched_at").alias("reply_id")
    return replies.select(
        "endpoint", reply_id, "location_id", "fetched_at", "status", "body"
    )


def fetch_requests(
    requests: DataFrame,
    transport: Transport,
    folder: str,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Send requests from `build_location_requests` and return one reply each, including failures.

    All endpoints use the same connections and so share one quota. Identical requests are
    deduplicated across locations, and replies are written to `folder` before anything reads them.
    Use a separate directory for each collection run: reusing one resumes that run, sending only
    requests with no stored reply. Requests are sent in batches, so a restart or lost executor
    repeats at most part of one batch.
    """
    completed = _read_stored_responses(requests.sparkSession, folder)
    pending = requests.select("request").distinct().join(completed, "request", "anti")
    null_keys = {
        "feed": lit(None).cast("string"),
        "location_id": lit(None).cast("bigint"),
    }
    for batch in _split_into_batches(pending.withColumns(null_keys), policy):
        final_attempts = _call_service(batch, lambda _: transport, policy).where(
            "is_last"
        )
        append(final_attempts.select(completed.columns), folder)
    return read_stored_replies(requests, folder)


def fetch_attempts(
    locations: DataFrame,
    service: Service,
    folder: str,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch both feeds for each location and return all attempts; `is_last` flags the final one.

    Rate limiting, batching and resuming work as in `fetch_requests`, but requests are not
    deduplicated across locations.
    """
    spark = locations.sparkSession
    join_keys = ["feed", "location_id"]
    is_resumed = bool(files.list_names(spark, folder))
    feed = when(col("endpoint") == CURRENT_ENDPOINT, CURRENT_FEED.name).otherwise(
        FORECAST_FEED.name
    )
    requests = build_location_requests(locations).withColumn("feed", feed)
    pending = requests.join(
        _read_stored_responses(spark, folder, _ATTEMPTS_SCHEMA), join_keys, "anti"
    )
    routed, transport_factory = service.route(pending, policy.retries + 1)
    for batch in _split_into_batches(routed, policy):
        append(_call_service(batch, transport_factory, policy), folder)
    attempts = _read_stored_responses(spark, folder, _ATTEMPTS_SCHEMA).where(
        col("location_id").isNotNull()
    )
    if is_resumed:
        # Only a resumed run can contain attempts for locations that are no longer listed.
        attempts = attempts.join(locations, "location_id", "semi")
    return attempts.withColumn(
        "reply_id", xxhash64(*join_keys, "attempt", "fetched_at")
    )


def fetch_replies(
    locations: DataFrame,
    endpoint: str,
    transport: Transport,
    folder: str,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch a single endpoint for every location using `fetch_requests`."""
    requests = build_location_requests(locations, [endpoint])
    return fetch_requests(requests, transport, folder, policy).drop("endpoint")


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL-encoded current weather and forecast requests for every listed location."""
    return build_location_requests(read_dataset(spark, data_dir, "locations"))
