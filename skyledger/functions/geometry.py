"""Spherical geometry.

Spatial searches use unit vectors (`x`, `y`, `z`) in a 3D grid. Chord length increases with
great-circle distance, and neither the poles nor the antimeridian need special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    floor,
    greatest,
    hypot,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def distance_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the great-circle distance in kilometres using the haversine formula."""
    sin_half_dlat = sin(radians(other_lat - lat) / 2)
    sin_half_dlon = sin(radians(other_lon - lon) / 2)
    cos_lat_product = cos(radians(lat)) * cos(radians(other_lat))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def bearing(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Return the initial bearing to the other position, from 0 to 360 degrees."""
    lat1 = radians(lat)
    lat2 = radians(other_lat)
    dlon = radians(other_lon - lon)
    north = cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(dlon)
    return pmod(degrees(atan2(sin(dlon) * cos(lat2), north)), lit(360.0))


def chord_length(km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def unit_vector(lat: Column, lon: Column) -> Column:
    """Convert a latitude and longitude to a point on the unit sphere."""
    cos_lat = cos(radians(lat))
    return struct(
        (cos_lat * cos(radians(lon))).alias("x"),
        (cos_lat * sin(radians(lon))).alias("y"),
        sin(radians(lat)).alias("z"),
    )


def latitude(point: Column) -> Column:
    """Return the latitude of the vector `point`, which need not be normalized."""
    return degrees(atan2(point["z"], hypot(point["x"], point["y"])))


def longitude(point: Column) -> Column:
    """Return the longitude of the vector `point`."""
    return degrees(atan2(point["y"], point["x"]))


def squared_chord(point: Column, other: Column) -> Column:
    """Return the squared Euclidean distance between two points."""
    deltas = (point[axis] - other[axis] for axis in AXES)
    return sum(delta * delta for delta in deltas)


def grid_cell_id(x: Column, y: Column, z: Column) -> Column:
    """Pack three grid indices into one cell ID, unique for cell sizes of 7 metres or more."""
    return (x * 2**21 + y) * 2**21 + z


def point_to_cell_id(point: Column, cell_size: Column | float) -> Column:
    """Return the ID of the grid cell containing `point`."""
    return grid_cell_id(*(floor(point[axis] / cell_size) for axis in AXES))


def bounding_box(point: Column) -> Column:
    """Aggregate points into their axis-aligned bounding box, with corners `low` and `high`."""
    low, high = (
        struct(*(agg_fn(point[a]).alias(a) for a in AXES)) for agg_fn in (F.min, F.max)
    )
    return struct(low.alias("low"), high.alias("high"))


def point_to_box(point: Column) -> Column:
    """Convert a point to a zero-size bounding box."""
    return struct(point.alias("low"), point.alias("high"))


def squared_box_distance(box: Column, other: Column) -> Column:
    """Return the minimum squared distance between two bounding boxes."""
    gaps = (
        greatest(
            box["low"][a] - other["high"][a], other["low"][a] - box["high"][a], lit(0.0)
        )
        for a in AXES
    )
    return sum(gap * gap for gap in gaps)
