"""Decimal arithmetic on double columns.

Measures are decimals stored as doubles. Summing them as doubles makes rounded means, and therefore
rankings, depend on row order. This module treats each double as its shortest round-trip decimal
representation, so the mean of 20.01 and 20.02 is 20.015 under any partitioning.

Casting every double to a decimal is slow, so values with few digits (nearly all of them) use
fixed-point integers. The rest are cast to decimals with scale 18. Only magnitudes of a billion or
more, which could overflow a decimal sum, stay in floating point.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

# A partial aggregate (sum and count) that can be stored and merged with others.
TOTAL_SCHEMA = (
    "STRUCT<hundredths BIGINT, decimals DECIMAL(38,18), oversized DOUBLE, count BIGINT>"
)

_DECIMAL_TYPE = "decimal(28,18)"
_DECIMAL_LIMIT = 1e9
_SCALED_LIMIT = 1e4
_TOTAL_FIELDS = ("hundredths", "decimals", "oversized", "count")


def _fits_fixed_point(value: Column, scale: int) -> Column:
    return (F.abs(value) < _SCALED_LIMIT) & (rint(value * scale) / scale == value)


def total(value: Column) -> Column:
    """Aggregate the exact sum and count of non-null values into a `TOTAL_SCHEMA` struct."""
    value = value.cast("double")
    is_fixed_point = _fits_fixed_point(value, 100)
    is_oversized = F.abs(value) >= _DECIMAL_LIMIT
    return struct(
        F.sum(when(is_fixed_point, rint(value * 100).cast("long"))).alias("hundredths"),
        F.sum(
            when(~is_fixed_point & ~is_oversized, value.try_cast(_DECIMAL_TYPE))
        ).alias("decimals"),
        F.sum(when(is_oversized, value)).alias("oversized"),
        count(value).alias("count"),
    )


def merge(totals: Column) -> Column:
    """Aggregate multiple `TOTAL_SCHEMA` structs into one."""
    return struct(*(F.sum(totals[field]).alias(field) for field in _TOTAL_FIELDS))


def _decimal_mean(totals: Column) -> Column:
    fixed_point_sum = coalesce(totals["hundredths"], lit(0)) * expr("0.01")
    decimal_sum = coalesce(totals["decimals"], lit(0))
    combined_sum = fixed_point_sum.cast("decimal(37,18)") + decimal_sum.cast(
        "decimal(37,18)"
    )
    return try_divide(combined_sum, totals["count"])


def _oversized_mean(totals: Column) -> Column:
    return coalesce(try_divide(totals["oversized"], totals["count"]), lit(0.0))


def _to_double(
    decimal_part: Column, oversized_part: Column, places: int | None
) -> Column:
    approximate = decimal_part.cast("double") + oversized_part
    if places is None:
        return approximate
    rounded = F.round(decimal_part, places).cast("double")
    return when(oversized_part == 0, rounded).otherwise(F.round(approximate, places))


def mean(totals: Column, places: int | None = None) -> Column:
    """Return the mean of a `TOTAL_SCHEMA` struct, or null if it has no values.

    If `places` is set, round to that many decimal places, with ties rounded away from zero.
    """
    return _to_double(_decimal_mean(totals), _oversized_mean(totals), places)


def mean_gap(upper: Column, lower: Column, places: int | None = None) -> Column:
    """Subtract the means of two `TOTAL_SCHEMA` structs, rounding only the result."""
    mean_diff = _decimal_mean(upper) - _decimal_mean(lower)
    return _to_double(
        mean_diff, _oversized_mean(upper) - _oversized_mean(lower), places
    )


def _evaluate_linear(formula: Callable[..., Column], *values: Column) -> Column:
    """Return the double nearest to the exact result of a linear formula with no constant term."""
    scale = 1_000_000
    is_fixed_point = fits_decimal = lit(True)
    for value in values:
        is_fixed_point &= _fits_fixed_point(value, scale)
        fits_decimal &= F.abs(value) < _DECIMAL_LIMIT
    return (
        when(
            is_fixed_point, formula(*(rint(value * scale) for value in values)) / scale
        )
        .when(
            fits_decimal,
            formula(*(value.try_cast(_DECIMAL_TYPE) for value in values)).cast(
                "double"
            ),
        )
        .otherwise(formula(*values))
    )


def difference(left: Column, right: Column) -> Column:
    """Return `left - right` without floating-point error.

    For example, 16.06 - 8.06 is 8, not 7.999999999999998.
    """
    return _evaluate_linear(lambda a, b: a - b, left, right)


def midpoint(left: Column, right: Column) -> Column:
    """Return `(left + right) / 2` without floating-point error."""
    return _evaluate_linear(lambda a, b: a / 2 + b / 2, left, right)


def multiply(value: Column, factor: int) -> Column:
    """Return `value * factor` without floating-point error."""
    return _evaluate_linear(lambda a: a * factor, value)
