"""Tests for loading the current and forecast serving tables from the API, using synthetic responses."""

from dataclasses import replace

from pyspark.sql.functions import udf

from skyledger.operators.replies import CURRENT_FEED, FORECAST_FEED
from skyledger.plans.answers import REPLAY_POLICY, WeatherServingTables
from skyledger.sources.replay import RecordedService
from skyledger.sources.service import FetchPolicy, LiveService, fetch_attempts
from tests.comparing import rows_of
from tests.samples import (
    START,
    make_document,
    to_utc_datetime,
    make_locations,
    make_reply,
    table,
)
from tests.stopping import stopped_at

WEEK_SECONDS = 7 * 86400


def recorded(spark, current_responses=(), forecast_responses=()):
    responses = {CURRENT_FEED: current_responses, FORECAST_FEED: forecast_responses}
    return RecordedService(
        {feed: table(spark, feed.dataset, responses[feed]) for feed in responses}
    )


def make_row_counter(spark):
    """Return an accumulator and an always-true filter that increments it for each row evaluated."""
    row_count = spark.sparkContext.accumulator(0)
    return (
        row_count,
        udf(lambda: row_count.add(1) or True, "boolean").asNondeterministic()(),
    )


def test_failures_are_retried_once_and_logged_and_new_run_overwrites_tables(
    spark, tmp_path
):
    current_responses = [
        *[make_reply(1, None, location=1, status=429)] * 2,
        make_reply(2, make_document(temp=2, labels=["Rain", "Rain"]), location=1),
        make_reply(3, None, location=2, status=404),
        make_reply(4, make_document(), location=2),
        make_reply(5, None, location=3, status=None),
        make_reply(6, None, location=3, status=503),
        make_reply(7, make_document(), location=3),
    ]
    slots = [
        make_document(dt=START + lead, temp=lead)
        for lead in (-1, 0, WEEK_SECONDS, WEEK_SECONDS + 1)
    ]
    forecast_responses = [
        make_reply(1, {"list": slots}, location=1),
        make_reply(2, "[]", location=2),
    ]
    # All three locations produce the same request, but each is fetched separately and gets its own response.
    locations_df = table(
        spark, "locations", [row | {"city": "alfa"} for row in make_locations(1, 2, 3)]
    )
    serving_tables = WeatherServingTables(spark, str(tmp_path), "asked")

    def refresh(service):
        return serving_tables.refresh(
            locations_df, service, REPLAY_POLICY, to_utc_datetime(START)
        )

    with stopped_at(serving_tables.tables[FORECAST_FEED], "replace"):
        refresh(recorded(spark, current_responses, forecast_responses))
    resumed_df = refresh(recorded(spark))

    assert rows_of(resumed_df, "feed", "location_id", "attempts", "status", "temp") == [
        *[("current", 1, 2, 200, 2)] * 2,
        ("current", 2, 1, 404, None),
        ("current", 3, 2, 503, None),
        ("forecast", 1, 1, 200, 0),
        ("forecast", 1, 1, 200, WEEK_SECONDS),
        ("forecast", 2, 1, 200, None),
        ("forecast", 3, 2, None, None),
    ]
    reason_counts = rows_of(serving_tables.rejects.read().groupBy("reason").count())
    assert reason_counts == [("http_error", 3), ("malformed", 1), ("no_reply", 3)]
    assert spark.newSession().table("asked_forecast").count() == 2

    refresh(recorded(spark, [make_reply(1, make_document(temp=9), location=2)]))
    assert rows_of(
        spark.newSession().table("asked_current"), "location_id", "temp"
    ) == [(2, 9)]
    assert spark.newSession().table("asked_forecast").isEmpty()


def test_stored_responses_are_read_once_and_parsed_with_their_feed_schema(
    spark, tmp_path, monkeypatch
):
    rows_read, counting_filter = make_row_counter(spark)
    monkeypatch.setattr(
        "skyledger.plans.answers.fetch_attempts",
        lambda *args: fetch_attempts(*args).filter(counting_filter),
    )
    # The first body matches only the current-weather schema, and the second only the forecast schema.
    slots = [make_document(temp=2), None, {"dt": START}]
    bodies = [
        make_document(temp=1) | {"city": {"id": "x"}},
        {"list": slots, "wind": "x"},
        None,
        "",
    ]
    responses = [make_reply(i, body, location=i) for i, body in enumerate(bodies)] * 2
    locations_df = table(spark, "locations", make_locations(0, 1, 2, 3))
    service = recorded(spark, responses, responses)
    serving_tables = WeatherServingTables(spark, str(tmp_path), "once")

    result_df = serving_tables.refresh(
        locations_df, service, REPLAY_POLICY, to_utc_datetime(START)
    )

    temps = [temp for _, _, temp in rows_of(result_df, "feed", "location_id", "temp")]
    assert temps == [1, None, None, None, None, 2, None, None]
    assert rows_of(
        serving_tables.rejects.read(), "location_id", "feed", "reason", "body"
    ) == [
        (0, "forecast", "mistyped", responses[0]["body"]),
        (1, "current", "mistyped", responses[1]["body"]),
        (2, "current", "empty_body", None),
        (2, "forecast", "empty_body", None),
        (3, "current", "empty_body", ""),
        (3, "forecast", "empty_body", ""),
    ]
    assert rows_read.value == 8


def test_new_run_reads_locations_once_and_resumed_run_picks_up_changes(spark, tmp_path):
    def fetch_responses(locations_df):
        service = LiveService(lambda request, _: (200, request.partition("?")[0]))
        policy = replace(REPLAY_POLICY, requests_per_wave=3)
        attempts_df = fetch_attempts(locations_df, service, str(tmp_path), policy)
        return rows_of(attempts_df, "location_id", "feed", "body")

    def make_expected_rows(*location_ids):
        feeds = [("current", "weather"), ("forecast", "forecast")]
        return sorted(
            (location_id, *feed) for location_id in location_ids for feed in feeds
        )

    rows_read, counting_filter = make_row_counter(spark)
    assert fetch_responses(table(spark, "locations", [])) == []
    assert fetch_responses(
        table(spark, "locations", make_locations(1, 2, 2, None)).filter(counting_filter)
    ) == make_expected_rows(1, 2, 2)
    assert rows_read.value == 4
    for _ in range(2):
        assert fetch_responses(
            table(spark, "locations", make_locations(1, 3))
        ) == make_expected_rows(1, 3)


def test_feeds_and_retries_share_one_rate_limit(spark, tmp_path):
    policy = FetchPolicy(requests_per_minute=1800, connections=2, retry_delay_seconds=0)
    locations_df = table(spark, "locations", make_locations(*range(20)))

    attempts_df = fetch_attempts(
        locations_df, LiveService(lambda *_: (500, "")), str(tmp_path), policy
    )

    fetch_times = [
        fetched_at.timestamp() for (fetched_at,) in rows_of(attempts_df, "fetched_at")
    ]
    assert len(fetch_times) == 80
    assert (
        max(
            sum(0 <= ts - window_start < 1 for ts in fetch_times)
            for window_start in fetch_times
        )
        <= 30 + 2
    )
