"""Tests for the weather API client. All hosts, API keys and replies are synthetic."""

import http.client
import io
import urllib.error
import urllib.request
import uuid
from collections import Counter
from types import SimpleNamespace

from skyledger.sources import service
from skyledger.sources.service import (
    FetchPolicy,
    HttpTransport,
    RateLimitedClient,
    fetch_replies,
)
from tests.comparing import rows_of
from tests.samples import table
from tests.stopping import stopped_at

FAST_FETCH_POLICY = FetchPolicy(
    requests_per_minute=10**6, connections=3, retry_delay_seconds=0
)


def make_logging_transport(log_dir):
    """Return a fake transport that writes a marker file per call, since calls run in other processes."""
    log_dir.mkdir()

    def handle_request(request, timeout):
        city = request.partition("q=")[2]
        is_retry = any(log_dir.glob(f"{city}-*"))
        (log_dir / f"{city}-{uuid.uuid4().hex}").touch()
        if city == "silent" or (city == "slow" and not is_retry):
            raise TimeoutError
        return {"unknown": 404, "broken": 503}.get(city, 200), city

    return handle_request


def count_calls(log_dir):
    return Counter(file.name.partition("-")[0] for file in log_dir.iterdir())


def locations(spark, cities):
    rows = [{"location_id": i, "city": city} for i, city in enumerate(cities)]
    return table(spark, "locations", rows)


def test_failures_are_recorded_and_only_transient_errors_are_retried(spark, tmp_path):
    locations_df = locations(
        spark, ["good", "good", "unknown", "slow", "silent", "broken"]
    )
    transport = make_logging_transport(tmp_path / "calls")

    replies_df = fetch_replies(
        locations_df, "weather", transport, str(tmp_path / "replies"), FAST_FETCH_POLICY
    )

    assert rows_of(replies_df, "location_id", "status", "body") == [
        (0, 200, "good"),
        (1, 200, "good"),
        (2, 404, "unknown"),
        (3, 200, "slow"),
        (4, None, None),
        (5, 503, "broken"),
    ]
    assert replies_df.select("reply_id").distinct().count() == 6
    assert count_calls(tmp_path / "calls") == Counter(
        good=1, unknown=1, slow=2, silent=2, broken=2
    )


def test_resumed_fetch_does_not_repeat_requests(spark, tmp_path):
    cities = [f"city{number}" for number in range(30)]
    policy = FetchPolicy(requests_per_minute=10**6, connections=2, requests_per_wave=10)
    transport = make_logging_transport(tmp_path / "calls")

    def run_fetch():
        output_dir = str(tmp_path / "replies")
        return fetch_replies(
            locations(spark, cities), "forecast", transport, output_dir, policy
        )

    with stopped_at(service, "append", after=True):
        run_fetch()
    assert 0 < len(count_calls(tmp_path / "calls")) < 30

    resumed_rows = rows_of(run_fetch())
    assert len(resumed_rows) == 30 and rows_of(run_fetch()) == resumed_rows
    assert count_calls(tmp_path / "calls") == Counter(cities)


def test_per_connection_rate_limit_includes_retries(monkeypatch):
    sleep_durations, request_times = [], []
    clock = SimpleNamespace(
        monotonic=lambda: sum(sleep_durations), sleep=sleep_durations.append
    )
    monkeypatch.setattr(service, "time", clock)

    def throttle_request(request, timeout):
        request_times.append(clock.monotonic())
        return 429, ""

    policy = FetchPolicy(requests_per_minute=120, connections=4, retry_delay_seconds=30)
    RateLimitedClient(throttle_request, policy).fetch_all(["a", "b", "c"])

    assert request_times == [2, 4, 6, 36, 38, 40]


def test_both_endpoints_share_one_rate_limit(spark, tmp_path):
    requests_df = service.build_location_requests(
        locations(spark, [f"city{n}" for n in range(40)])
    )
    policy = FetchPolicy(requests_per_minute=1800, connections=2)

    replies_df = service.fetch_requests(
        requests_df, lambda *_: (200, "{}"), str(tmp_path), policy
    )

    fetch_times = [
        fetched_at.timestamp() for (fetched_at,) in rows_of(replies_df, "fetched_at")
    ]
    assert rows_of(replies_df.groupBy("endpoint").count()) == [
        ("forecast", 40),
        ("weather", 40),
    ]
    assert (
        max(sum(0 <= ts - start < 1 for ts in fetch_times) for start in fetch_times)
        <= 30 + 2
    )


def test_http_transport_adds_api_key_and_redacts_it_from_replies(monkeypatch):
    calls = []

    def raise_unauthorized(url, timeout):
        calls.append((url, timeout))
        raise urllib.error.HTTPError(
            url, 401, "refused", None, io.BytesIO(url.encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_unauthorized)
    transport = HttpTransport("https://weather.invalid/v1/", "made up")

    assert transport("weather?q=a", 3) == (
        401,
        "https://weather.invalid/v1/weather?q=a&appid=***",
    )
    assert calls == [("https://weather.invalid/v1/weather?q=a&appid=made+up", 3)]
    assert "made up" not in repr(transport)


def test_truncated_reply_is_treated_as_no_reply(monkeypatch):
    def raise_incomplete_read(url, timeout):
        raise http.client.IncompleteRead(b"{")

    monkeypatch.setattr(urllib.request, "urlopen", raise_incomplete_read)
    client = RateLimitedClient(
        HttpTransport("https://weather.invalid", "made-up"), FAST_FETCH_POLICY
    )
    (attempts,) = client.fetch_all(["weather?q=a"])
    assert [(reply.status, reply.body) for reply in attempts] == [(None, None)] * 2
