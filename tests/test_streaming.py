"""Test that streaming tables converge to their batch SQL results despite out-of-order data and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.catalog import TOPICS
from skyledger.sources import files
from skyledger.sources.datasets import stream_dataset
from skyledger.sql_checks import load_sql
from skyledger.streaming import boards, episodes
from tests.awkward import generate_edge_case_tables
from tests.comparing import rows_of
from tests.samples import (
    START,
    make_document,
    to_utc_datetime,
    make_reading,
    make_reply,
    write_tables,
)

SQL = load_sql()
STREAMING_QUERIES = {query.__name__: query for query in TOPICS["Live tables"]}
SECONDS_PER_HOUR = 3600


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """Run all streaming queries over three out-of-order batches and an empty one, injecting two crashes.

    The first crash occurs just before the table commit, when the batch's auxiliary tables are already
    written. The second occurs just after, before Spark has committed the batch to its checkpoint.
    """
    data_dir = tmp_path_factory.mktemp("streams")
    tables = generate_edge_case_tables(seed=2)
    original_create_text = files.create_text

    def run_all_queries():
        with ThreadPoolExecutor(5) as pool:
            return {
                name: pool.submit(query, spark, str(data_dir), f"{data_dir}/{name}")
                for name, query in STREAMING_QUERIES.items()
            }

    def crash_before_commit(*args):
        raise RuntimeError("stopped by the test")

    def crash_after_commit(*args):
        original_create_text(*args)
        raise RuntimeError("stopped by the test")

    for batch_id, crash in enumerate([None, crash_before_commit, crash_after_commit]):
        write_tables(
            data_dir, **{name: rows[batch_id::3] for name, rows in tables.items()}
        )
        if crash:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(files, "create_text", crash)
                successful_queries = [
                    name
                    for name, future in run_all_queries().items()
                    if not future.exception()
                ]
            assert successful_queries == ["stream_distinct_readings"]
            for commit_file in list(
                data_dir.glob(f"{successful_queries[0]}/_progress/commits/*{batch_id}*")
            ):
                commit_file.unlink()
        for future in run_all_queries().values():
            future.result()
    write_tables(data_dir, **dict.fromkeys(tables, ()))
    return data_dir, run_all_queries()


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends input rows, runs a streaming query on them and returns its output."""

    def run_query(query, **tables):
        return query(spark, write_tables(tmp_path, **tables), f"{tmp_path}/live")

    return run_query


def test_late_reading_merges_episodes_without_rewriting_old_partitions(
    spark, tmp_path, deliver
):
    def ingest_rain_readings(*hours):
        rows = [
            make_reading(1, START + hour * SECONDS_PER_HOUR, main="Rain")
            for hour in hours
        ]
        actual = rows_of(deliver(episodes.stream_rain_episodes, raw_readings=rows))
        return [
            ((first - START) // SECONDS_PER_HOUR, (last - START) // SECONDS_PER_HOUR, n)
            for _, first, last, n in actual
        ]

    assert ingest_rain_readings(-100, 20, 32, 33) == [
        (-100, -100, 1),
        (20, 20, 1),
        (32, 33, 2),
    ]
    episodes_table = episodes.RainEpisodes(spark, f"{tmp_path}/live").table
    old_files = episodes_table.read([date(2023, 10, 27)]).inputFiles()

    assert ingest_rain_readings(26, 33) == [(-100, -100, 1), (20, 33, 4)]
    assert (
        old_files
        and episodes_table.read([date(2023, 10, 27)]).inputFiles() == old_files
    )


def test_outage_extends_across_days_closes_and_is_split_by_late_success(deliver):
    def ingest_replies(status, *days):
        rows = [
            make_reply(
                day,
                None,
                status=status,
                fetched_at=to_utc_datetime(START + day * 86400),
            )
            for day in days
        ]
        outages = rows_of(deliver(episodes.stream_fetch_outages, current_replies=rows))
        return [
            (first_reply_id, failures, end and end.day - 1)
            for _, first_reply_id, _, failures, end in outages
        ]

    assert ingest_replies(503, 0, 1) == []
    assert ingest_replies(None, 2, 4, 5, 6) == [(0, 6, None)]
    assert ingest_replies(200, 9) == [(0, 6, 9)]
    assert ingest_replies(200, 3) == [(0, 3, 3), (4, 3, 9)]
    assert ingest_replies(404, 7, 10) == [(0, 3, 3), (4, 4, 9)]


def test_ongoing_outage_extends_without_rereading_old_replies(deliver, tmp_path):
    def ingest_failures(*days):
        fetch_times = [to_utc_datetime(START + day * 86400) for day in days]
        rows = [
            make_reply(day, None, status=404, fetched_at=ts)
            for day, ts in zip(days, fetch_times)
        ]
        return rows_of(
            deliver(episodes.stream_fetch_outages, current_replies=rows), "failures"
        )

    assert ingest_failures(0, 1, 2) == [(3,)]
    next(tmp_path.glob("live/seen/date=2023-11-01/part-*")).write_text(
        "made unreadable on purpose"
    )
    assert ingest_failures(2, 3) == [(4,)]


def corrupt_files(base_dir, *patterns):
    """Make stored files unreadable on purpose, so that opening one fails."""
    for pattern in patterns:
        part_files = list(base_dir.glob(f"live/{pattern}/part-*"))
        assert part_files
        for file in part_files:
            file.write_text("spoiled")


def test_late_and_new_readings_do_not_scan_intermediate_partitions(
    spark, tmp_path, deliver
):
    def ingest_rain_readings(*timestamps):
        rows = [make_reading(1, dt, main="Rain") for dt in timestamps]
        deliver(episodes.stream_rain_episodes, raw_readings=rows)

    ingest_rain_readings(SECONDS_PER_HOUR, START, START + 240 * SECONDS_PER_HOUR)
    corrupt_files(tmp_path, "data/*/date=2023-11-01", "seen/date=2023-11-01")
    ingest_rain_readings(0, START + 241 * SECONDS_PER_HOUR)

    episodes_table = episodes.RainEpisodes(spark, f"{tmp_path}/live").table
    assert rows_of(
        episodes_table.read([date(1970, 1, 1), date(2023, 11, 11)]), "readings"
    ) == [(2,), (2,)]


def test_late_and_new_failures_do_not_scan_intermediate_partitions(
    spark, tmp_path, deliver
):
    def ingest_replies(status_by_day):
        rows = [
            make_reply(
                day,
                None,
                status=status,
                fetched_at=to_utc_datetime(START + day * 86400),
            )
            for day, status in status_by_day.items()
        ]
        deliver(episodes.stream_fetch_outages, current_replies=rows)

    ingest_replies({0: 503, 2: 503, 3: 200, 8: 200, 9: 503, 10: 200, 14: 503, 15: 503})
    corrupt_files(tmp_path, "data/*/date=2023-11-11", "seen/date=2023-11-1[01]")
    ingest_replies({1: 503, 16: 503})

    outages_table = episodes.FetchOutages(spark, f"{tmp_path}/live").table
    outages_df = outages_table.read([date(2023, 11, 4), date.max])
    assert rows_of(outages_df, "first_reply_id", "failures") == [(0, 3), (14, 3)]


def test_single_city_upsert_rewrites_only_one_bucket(deliver):
    initial_replies = [make_reply(city, make_document(city)) for city in range(40)]
    old_files = set(
        deliver(
            boards.stream_current_board, current_replies=initial_replies
        ).inputFiles()
    )
    updates = [make_reply(50, make_document(7, dt=START + 1))]
    latest_df = deliver(boards.stream_current_board, current_replies=updates)

    assert len(old_files) > 10 and len(old_files - set(latest_df.inputFiles())) == 1
    assert rows_of(latest_df, "id", "reply_id") == [
        (n, 50 if n == 7 else n) for n in range(40)
    ]


def test_upsert_ignores_stale_readings_and_quarantines_malformed_replies_once(
    spark, tmp_path, deliver
):
    # The HTML body is synthetic test data.
    malformed_reply = make_reply(2, "<html>")
    latest_reply = make_reply(1, make_document(dt=START + 9))
    deliver(
        boards.stream_current_board, current_replies=[latest_reply, malformed_reply]
    )
    latest_df = deliver(
        boards.stream_current_board,
        current_replies=[make_reply(3, make_document()), malformed_reply],
    )

    assert rows_of(latest_df, "id", "reply_id") == [(1, 1)]
    rejects_df = boards.LatestReadings(spark, f"{tmp_path}/live").rejects.read()
    assert rows_of(rejects_df, "reply_id", "reason", "body") == [
        (2, "malformed", "<html>")
    ]


def test_table_rejects_stream_with_missing_checkpoint(spark, tmp_path):
    data_dir = write_tables(tmp_path, current_replies=[make_reply(1, make_document())])
    latest_readings = boards.LatestReadings(spark, f"{tmp_path}/live")
    latest_readings.table.replace(
        latest_readings.table.read(), {"query": "an earlier stream", "batch": 7}
    )
    with pytest.raises(StreamingQueryException, match="progress is gone"):
        latest_readings.catch_up(stream_dataset(spark, data_dir, "current_replies"))
