"""Tests for forecast slot revisions against hand-calculated results."""

import pytest

from skyledger.forecasts.issues import compute_slot_revisions
from skyledger.functions.times import DAY, HOUR, SLOT
from tests.comparing import rows_of
from tests.samples import START, to_utc_datetime, table


@pytest.mark.parametrize("seconds_apart", [1, HOUR // 3, HOUR // 2, DAY])
def test_revisions_are_independent_of_hourly_bucketing(spark, seconds_apart):
    slot = START + 10 * DAY

    def make_forecast_row(issue_index, temp, main=None, city_id=1, dt=slot):
        issued_at = to_utc_datetime(START + issue_index * seconds_apart)
        return {
            "city_id": city_id,
            "dt": dt,
            "issued_at": issued_at,
            "temp": temp,
            "main": main,
        }

    rows = [
        make_forecast_row(0, 10.0),
        make_forecast_row(1, 12.0, "Rain"),
        make_forecast_row(2, 11.0, "rain"),
    ]
    rows += [
        make_forecast_row(3, 18.0),
        make_forecast_row(3, 2.0, "Rain"),
        make_forecast_row(4, None, "Clear"),
    ]
    rows += [
        make_forecast_row(5, 17.0, "Rain"),
        make_forecast_row(6, 15.0, "Rain"),
        make_forecast_row(7, 14.0),
    ]
    rows += [
        make_forecast_row(issue_index, 5.0, dt=slot + SLOT) for issue_index in (0, 7)
    ]
    rows += [
        make_forecast_row(0, 30.0, city_id=2),
        make_forecast_row(1, None, city_id=2),
    ]
    rows += [
        make_forecast_row(issue_index, 1.0, city_id=None) for issue_index in (0, 1)
    ]
    rows += [make_forecast_row(issue_index, 1.0, dt=None) for issue_index in (0, 1)]

    revisions = compute_slot_revisions(
        table(spark, "forecast_history", [*reversed(rows), *rows])
    )
    assert rows_of(revisions) == [
        (1, slot, 7, 10.0, 14.0, 7.0, 4),
        (1, slot + SLOT, 2, 5.0, 5.0, 0.0, 0),
    ]
