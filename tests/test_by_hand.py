"""Tests for due locations, observed headlines, warm spells and degree days against hand-computed values."""

from datetime import date

from skyledger.climate.series import warm_spells, weekly_degree_days
from skyledger.functions.times import DAY
from skyledger.plans.due import locations_due
from skyledger.plans.refined import observed_headlines
from tests.comparing import assert_rows, rows_of
from tests.samples import (
    START,
    make_document,
    to_utc_datetime,
    make_locations,
    make_reading,
    make_reply,
    write_tables,
)


def test_location_is_due_when_last_valid_response_is_stale(spark, tmp_path):
    def make_reply_with_age(location_id, age_seconds, **overrides):
        fetched_at = to_utc_datetime(START - age_seconds)
        return make_reply(
            location_id,
            make_document(),
            location_id,
            fetched_at=fetched_at,
            **overrides
        )

    data_dir = write_tables(
        tmp_path,
        locations=make_locations(1, 2, 3),
        current_replies=[
            make_reply_with_age(1, DAY - 1),
            make_reply_with_age(2, DAY),
            make_reply_with_age(3, 0, status=500),
        ],
        forecast_replies=[
            make_reply_with_age(1, 5 * DAY),
            make_reply_with_age(2, 4 * DAY),
            make_reply_with_age(3, -1),
        ],
    )
    due_df = locations_due(spark, data_dir, to_utc_datetime(START))
    assert rows_of(due_df, "feed", "location_id", "last_served_at") == [
        ("current", 2, to_utc_datetime(START - DAY)),
        ("current", 3, None),
        ("forecast", 1, to_utc_datetime(START - 5 * DAY)),
        ("forecast", 3, None),
    ]


def test_observed_headlines_ignore_duplicate_and_invalid_readings(spark, tmp_path):
    rows = [make_reading(1, START, 10.0, name="Alfa", main="Rain")] * 3
    rows += [
        make_reading(1, START + 60, 20.0, name="Alfa"),
        make_reading(1, START + 99, 293.0, name="Alfa"),
    ]
    rows += [make_reading(2, START, 14.0, name="Beta")]
    headlines_df = observed_headlines(spark, write_tables(tmp_path, raw_readings=rows))
    expected = [
        ("coldest", "Beta", 14),
        ("hottest", "Alfa", 15),
        ("rainiest", "Alfa", 1),
    ]
    assert rows_of(headlines_df) == expected


def test_warm_spell_requires_three_consecutive_days_two_degrees_above_mean(
    spark, tmp_path
):
    daily_highs = [12, 13, 14, 5, 15, 15, 11, 3, 2]
    rows = [
        make_reading(1, START + day * DAY, high) for day, high in enumerate(daily_highs)
    ]
    spells_df = warm_spells(spark, write_tables(tmp_path, raw_readings=rows))
    assert_rows(spells_df, [(1, date(2023, 11, 1), date(2023, 11, 3), 3, 14.0, 3.0)])


def test_degree_days_are_aggregated_by_week_starting_monday(spark, tmp_path):
    temps_by_offset = {0: 8, 60: 12, DAY: 21, 4 * DAY: 17, 5 * DAY: 18}
    rows = [
        make_reading(1, START + seconds, temp)
        for seconds, temp in temps_by_offset.items()
    ]
    weekly_df = weekly_degree_days(spark, write_tables(tmp_path, raw_readings=rows))
    assert_rows(
        weekly_df,
        [(1, date(2023, 10, 30), 3, 9.0, 3.0), (1, date(2023, 11, 6), 1, 0.0, 0.0)],
    )
