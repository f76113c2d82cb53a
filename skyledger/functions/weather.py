"""Shared weather definitions: rain classification, plausible value ranges and unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, when

RAIN = "Rain"

# Physically plausible ranges (inclusive), in degrees Celsius, percent, hPa, m/s and degrees.
TEMP_LIMITS = (-90, 60)
HUMIDITY_LIMITS = (0, 100)
PRESSURE_LIMITS = (800, 1100)
SPEED_LIMITS = (0, 120)
DIRECTION_LIMITS = (0, 360)

COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

_METRES_PER_SECOND_IN_MPH = 0.44704
_ZERO_CELSIUS_IN_KELVIN = 273.15


def is_rain(label: Column) -> Column:
    """Check whether a condition label is exactly `Rain`; false for drizzle, storms and null."""
    return label.eqNullSafe(RAIN)


def is_plausible_temp(temp: Column) -> Column:
    """Check whether `temp` is a plausible air temperature in degrees Celsius."""
    return temp.between(*TEMP_LIMITS)


def compass_point(degrees: Column) -> Column:
    """Map a direction from 0 to 360 degrees to the nearest of the eight compass points."""
    step = 360 / len(COMPASS_POINTS)
    index = floor(degrees / step + 0.5) % len(COMPASS_POINTS)
    return get(lit(list(COMPASS_POINTS)), index.cast("int"))


def unit_system(requested_units: Column) -> Column:
    """Return the unit system of the API response; unrecognized values default to `standard`."""
    return when(requested_units.isin("metric", "imperial"), requested_units).otherwise(
        "standard"
    )


def to_celsius(temp: Column, units: Column) -> Column:
    """Convert a temperature from the given `unit_system` to degrees Celsius."""
    return (
        when(units == "metric", temp)
        .when(units == "imperial", (temp - 32) / 1.8)
        .otherwise(temp - _ZERO_CELSIUS_IN_KELVIN)
    )


def to_metres_per_second(speed: Column, units: Column) -> Column:
    """Convert a wind speed from the given `unit_system` to metres per second."""
    return when(units == "imperial", speed * _METRES_PER_SECOND_IN_MPH).otherwise(speed)
