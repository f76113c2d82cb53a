"""UTC calendar arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

import heapq
import operator
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from itertools import chain, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    expr,
    floor,
    lit,
    sequence,
    transform,
    translate,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# The weather service forecasts at three-hour intervals, on the hour.
SLOT = 3 * HOUR

_EPOCH_DAY = date(1970, 1, 1)


def midnight_epoch(day: date) -> int:
    """Return the epoch seconds at the start of a UTC day."""
    return (day - _EPOCH_DAY).days * DAY


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def time_bucket(epoch: Column, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing `epoch`, counted from the Unix epoch."""
    return floor(epoch / bucket_seconds)


def _is_valid_epoch(epoch: Column) -> Column:
    """Check that `epoch` is in range, so that bad values (e.g. milliseconds) cannot fail a job."""
    return epoch.between(
        midnight_epoch(date(1900, 1, 1)), midnight_epoch(date(9999, 1, 1))
    )


def utc_date(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return when(
        _is_valid_epoch(epoch), date_from_unix_date(time_bucket(epoch, DAY).cast("int"))
    )


def timestamp_to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return utc_date(unix_seconds(timestamp))


def utc_text(epoch: Column) -> Column:
    """Format epoch seconds as `yyyy-MM-dd HH:mm:ss` in UTC, or null if out of range."""
    timestamp_ntz = expr("TIMESTAMP_NTZ '1970-01-01'") + epoch * expr(
        "INTERVAL 1 SECOND"
    )
    return when(_is_valid_epoch(epoch), timestamp_ntz.cast("string"))


def format_partition_date(timestamp: Column) -> Column:
    """Format a timestamp's UTC date as `yyyyMMdd` for partition directory names."""
    return translate(timestamp_to_utc_date(timestamp).cast("string"), "-", "")


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing `day`."""
    return date_sub(day, weekday(day))


def iso_date(text: Column) -> Column:
    """Parse `text` as a strict `yyyy-MM-dd` date, returning null for anything else."""
    return when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def seconds_until(epoch: Column, since: Column) -> Column:
    """Return the elapsed seconds, including fractions, from the timestamp `since` to `epoch`."""
    return (epoch * 1_000_000 - unix_micros(since)) / 1_000_000


@dataclass(frozen=True)
class Period:
    """A UTC date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts: {self.start} to {self.end}"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    def covers(self, epoch: Column) -> Column:
        """Check whether `epoch` is in the period, in a form that supports predicate pushdown."""
        return (epoch >= midnight_epoch(self.start)) & (
            epoch < midnight_epoch(self.end)
        )

    def day_number(self, day: Column) -> Column:
        """Return the number of days from the start of the period to `day`."""
        return datediff(day, lit(self.start))

    def dates(self) -> Column:
        """Return an array of all dates in the period."""
        offsets = sequence(lit(0), lit(self.days - 1))
        return transform(offsets, lambda offset: date_add(lit(self.start), offset))


def build_date_filter(
    epoch: Column, days: Iterable[date], max_ranges: int = 32
) -> Column:
    """Build a pushdown predicate that matches at least every epoch on the given UTC days.

    If the days form more than `max_ranges` contiguous ranges, the shortest gaps also match.
    """
    sorted_days = sorted(set(days))
    if not sorted_days:
        return lit(False)
    one_day = timedelta(days=1)
    gaps = [(a + one_day, b) for a, b in pairwise(sorted_days) if b - a > one_day]
    gaps = sorted(heapq.nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    boundaries = [sorted_days[0], *chain.from_iterable(gaps), sorted_days[-1] + one_day]
    periods = map(Period, boundaries[::2], boundaries[1::2])
    return reduce(operator.or_, (period.covers(epoch) for period in periods))
