"""Tests for history reports against hand-computed results, and for the refined layer."""

from datetime import date, datetime

import pytest

from skyledger.catalog import QUERIES
from skyledger.defaults import REPORT_PERIOD
from skyledger.functions.times import Period
from skyledger.plans.refined import (
    REPORT_QUERIES,
    get_report_table,
    build_refined_tables,
)
from skyledger.reports import history, latest
from skyledger.reports.history import HistoryReport, SummarizedReport
from skyledger.sources import files
from skyledger.sources.datasets import read_dataset
from tests.comparing import rows_of
from tests.samples import (
    START,
    make_forecast,
    make_locations,
    make_reply,
    table,
    write_tables,
)
from tests.stopping import stopped_at

FORECAST_SLOTS = [
    ("Alfa", "2023-10-30 21:00:00", 10, 30, 5, 50, "Clear"),
    ("Alfa", "2023-10-31 00:00:00", 20, 22, 18, 80, "Rain"),
    ("Alfa", "2023-10-31 03:00:00", 22, 24, 20, 90, "Rain"),
    ("Alfa", "2023-11-30 00:00:00", 40, 41, 39, 10, "Rain"),
    ("Beta", "2023-10-31 00:00:00", 28, 29, 27, 60, "Rain"),
    ("Beta", "2023-11-07 12:00:00", 30, 31, 29, 70, "Rain"),
    ("Gama", "2023-11-01 12:00:00", 15, 18, 12, 40, "Clouds"),
]
FIELDS = ("temp", "temp_max", "temp_min", "humidity", "main")
HISTORY = [
    make_forecast(name, timestamp, **dict(zip(FIELDS, values)))
    for name, timestamp, *values in FORECAST_SLOTS
]


@pytest.mark.parametrize("kind", [HistoryReport, SummarizedReport])
def test_reports_match_hand_computed_results(spark, kind):
    report = kind(table(spark, "forecast_history", HISTORY))

    assert rows_of(report.mean_temperature_extremes()) == [("Beta", 30.0, "Gama", 12.0)]
    assert rows_of(report.hottest_and_coldest_city()) == [("Beta", 29.0, "Gama", 15.0)]
    assert rows_of(report.humidity_extremes()) == [("Alfa", 85.0, "Gama", 40.0)]
    assert rows_of(report.widest_temperature_spread(), "name", "temp_spread") == [
        ("Alfa", 25.0)
    ]
    assert rows_of(report.rain_frequency()) == [("Alfa", 2, 1, 2), ("Beta", 2, 2, 1)]
    variation = report.temperature_variation_extremes().collect()
    assert variation == [("highest", "Gama", 6.0), ("lowest", "Beta", 2.0)]
    assert rows_of(report.daily_mean_temperature()) == [
        ("Alfa", date(2023, 10, 31), 21.0),
        ("Alfa", date(2023, 11, 30), 40.0),
        ("Beta", date(2023, 10, 31), 28.0),
        ("Beta", date(2023, 11, 7), 30.0),
        ("Gama", date(2023, 11, 1), 15.0),
    ]


def test_rounded_mean_ties_are_broken_by_name_in_code_point_order(spark):
    temps = {None: 20.004, "𐐎": 20.001, "ｚ": 20.002, "A": None}
    rows = [
        make_forecast(name, "2023-11-01 00:00:00", temp=temp)
        for name, temp in temps.items()
    ]
    report = HistoryReport(table(spark, "forecast_history", rows))
    assert rows_of(report.hottest_and_coldest_city()) == [("ｚ", 20.0, "ｚ", 20.0)]


def test_same_name_cities_merge_when_grouped_by_name_but_not_by_id(spark):
    rows = [
        make_forecast("Alfa", "2023-11-01", city_id=city, temp=10 * city)
        for city in (1, 2)
    ]
    same_name_df = table(spark, "forecast_history", rows)
    by_name = HistoryReport(same_name_df)
    by_id = HistoryReport(same_name_df, city="city_id")
    assert rows_of(by_name.hottest_and_coldest_city()) == [("Alfa", 15.0, "Alfa", 15.0)]
    assert rows_of(by_id.hottest_and_coldest_city()) == [(2, 20.0, 1, 10.0)]


def test_temperature_extremes_are_empty_when_temp_min_is_missing(spark):
    rows = [make_forecast("Alfa", "2023-11-01 00:00:00", temp_max=5)]
    report = HistoryReport(table(spark, "forecast_history", rows))
    assert report.mean_temperature_extremes().isEmpty()
    assert report.temperature_variation_extremes().isEmpty()


def test_report_is_filtered_by_period_sorted_and_queryable_in_sql(spark, awkward_dir):
    period = Period(date(2023, 10, 30), date(2023, 11, 1))
    rows = history.daily_mean_temperature(spark, awkward_dir, period).collect()

    assert {row["date"].day for row in rows} == {30, 31, 1}
    assert rows == sorted(rows, key=lambda row: (row["name"] or "", row["date"]))
    assert set(spark.sql("SELECT * FROM daily_mean_temperature").collect()) == set(rows)


def test_refined_tables_match_standalone_queries(spark, awkward_dir, tmp_path):
    history_df = read_dataset(spark, awkward_dir, "forecast_history")
    build_refined_tables(history_df, REPORT_PERIOD, str(tmp_path))
    for name in (query.__name__ for query in REPORT_QUERIES):
        refined_df = spark.newSession().sql(f"SELECT * FROM refined_{name}")
        assert rows_of(refined_df) == rows_of(QUERIES[name](spark, awkward_dir))


def test_rerun_overwrites_only_its_period_and_interrupted_run_changes_nothing(
    spark, tmp_path
):
    def read_hottest_city(period):
        report_table = get_report_table(
            spark, str(tmp_path), "hottest_and_coldest_city", period
        )
        return rows_of(report_table.read(), "high_city")

    history_df = table(spark, "forecast_history", HISTORY)
    december = Period(date(2023, 11, 30), date(2023, 12, 30))
    for period in (december, REPORT_PERIOD):
        build_refined_tables(history_df, period, str(tmp_path))
    with stopped_at(files, "create_text"):
        build_refined_tables(
            history_df.filter("name = 'Gama'"), REPORT_PERIOD, str(tmp_path)
        )
    assert read_hottest_city(REPORT_PERIOD) == [("Beta",)]

    build_refined_tables(
        history_df.filter("name = 'Gama'"), REPORT_PERIOD, str(tmp_path)
    )
    assert (read_hottest_city(REPORT_PERIOD), read_hottest_city(december)) == (
        [("Gama",)],
        [("Alfa",)],
    )
    assert spark.sql(
        "SELECT * FROM refined_headlines WHERE headline = 'rainiest'"
    ).isEmpty()


def test_stored_forecast_respects_as_of_time_and_horizon(spark, tmp_path):
    slots = [
        {"dt": START + day * 86400, "weather": [{"main": "Rain"}]} for day in range(5)
    ]
    replies = [
        make_reply(0, {"city": {"name": "Alfa"}, "list": slots}),
        make_reply(1, None, status=500),
    ]
    data_dir = write_tables(
        tmp_path, locations=make_locations(1), forecast_replies=replies
    )

    for horizon_days in (2, 1):
        latest.upcoming_forecast(
            spark, data_dir, datetime(2023, 11, 2), horizon_days, f"{tmp_path}/out"
        )
    forecast_df = spark.sql("SELECT date FROM upcoming_forecast")
    assert rows_of(forecast_df) == [("2023-11-02 00:00:00",), ("2023-11-03 00:00:00",)]
