"""Temperature interpolation onto a regular grid, for dashboard maps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from skyledger.functions.geometry import EARTH_RADIUS_KM, distance_km
from skyledger.operators.readings import (
    compute_daily_mean_temperatures,
    get_temperature_readings,
)
from skyledger.sources.datasets import read_dataset
from skyledger.spatial.positions import NEIGHBOUR_RADIUS_KM, get_city_positions


def _grid_points_in_range(
    cities_df: DataFrame, points_per_degree: int, radius_km: float
) -> DataFrame:
    """Return one row per city `id` and grid point within `radius_km`, with their distance.

    Candidate points are computed from each city's bounding box, so no join is needed.
    """
    lat, lon = col("lat"), col("lon")
    angular_radius = radius_km / EARTH_RADIUS_KM
    max_row = 90 * points_per_degree - 1
    antimeridian_index = 180 * points_per_degree

    row_indices = sequence(
        floor((lat - math.degrees(angular_radius)) * points_per_degree),
        ceil((lat + math.degrees(angular_radius)) * points_per_degree),
    )
    # The search circle spans more longitude near a pole, and all longitudes if it contains one.
    cos_lat = cos(radians(lat))
    lon_delta = degrees(asin(math.sin(angular_radius) / cos_lat))
    column_indices = when(
        cos_lat > math.sin(min(angular_radius, math.pi / 2)),
        sequence(
            floor((lon - lon_delta) * points_per_degree),
            ceil((lon + lon_delta) * points_per_degree),
        ),
    ).otherwise(sequence(lit(-antimeridian_index), lit(antimeridian_index - 1)))

    wrapped_index = (
        pmod(col("column") + antimeridian_index, lit(2 * antimeridian_index))
        - antimeridian_index
    )
    return (
        cities_df.withColumn("row", explode(row_indices))
        .filter(F.abs("row") <= max_row)
        .withColumn("column", explode(column_indices))
        .withColumns(
            {
                "grid_lat": col("row") / points_per_degree,
                "grid_lon": wrapped_index / points_per_degree,
            }
        )
        .withColumn("km", distance_km(lat, lon, col("grid_lat"), col("grid_lon")))
        .filter(col("km") <= radius_km)
        .select("id", "grid_lat", "grid_lon", "km")
    )


def interpolate_temperature_grid(
    raw_df: DataFrame,
    points_per_degree: int = 2,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Interpolate daily mean temperatures onto a grid using inverse squared distance weighting.

    Grid points with no reporting city in range are omitted. Distances are clamped to at least 1 km,
    so that a city on a grid point has a finite weight.
    """
    grid_points_df = _grid_points_in_range(
        get_city_positions(raw_df), points_per_degree, radius_km
    )
    weights_df = grid_points_df.withColumn(
        "weight", F.pow(greatest("km", lit(1.0)), -2)
    )
    contributions_df = compute_daily_mean_temperatures(
        get_temperature_readings(raw_df)
    ).join(weights_df, "id")
    return contributions_df.groupBy("date", "grid_lat", "grid_lon").agg(
        count("*").alias("cities"),
        (F.sum(col("temp") * col("weight")) / F.sum("weight")).alias("temp"),
    )


def temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperatures on a half-degree grid, interpolated from nearby cities."""
    return interpolate_temperature_grid(read_dataset(spark, data_dir, "raw_readings"))
