"""Clustering and tracking of rain areas: connected groups of cities with rain on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    first,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from skyledger.functions.geometry import AXES, bearing, distance_km, latitude, longitude
from skyledger.functions.times import utc_date
from skyledger.functions.weather import RAIN
from skyledger.operators.clusters import with_clusters
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_lookup
from skyledger.operators.readings import filter_not_null
from skyledger.runtime import materialize
from skyledger.sources.datasets import read_dataset
from skyledger.spatial.positions import NEIGHBOUR_RADIUS_KM, get_city_positions


def _get_rainy_cities(raw_df: DataFrame) -> DataFrame:
    rain_df = filter_not_null(raw_df, "id", "dt").filter(col("main") == RAIN)
    rainy_days_df = rain_df.select("id", utc_date(col("dt")).alias("date")).distinct()
    return rainy_days_df.join(get_city_positions(raw_df).select("id", "point"), "id")


def cluster_rain_areas(
    raw_df: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return each rainy city and day with its area's ID (the minimum city ID) and city count."""
    clustered_df = with_clusters(
        _get_rainy_cities(raw_df).withColumn("layer", col("date")), radius_km
    )
    clustered_df = materialize(clustered_df.select("date", "id", "cluster"))
    areas_df = clustered_df.groupBy("cluster").agg(
        F.min("id").alias("area_id"), count("*").alias("area_cities")
    )
    return join_lookup(clustered_df, areas_df, ["cluster"]).select(
        "date", "id", "area_id", "area_cities"
    )


def _build_areas_with_transitions(raw_df: DataFrame, radius_km: float) -> DataFrame:
    """Return one row per rain area with its incoming (`entered`) and outgoing (`left`) transitions.

    A transition is a cluster over the rainy cities of two consecutive days, linking the first day's
    areas to the second's. Layers are indexed in half days, so that a single run clusters each city
    within its own day, with the previous day and with the next day.
    """
    layer_offsets = {"entered": -1, "area": 0, "left": 1}
    layered_df = (
        _get_rainy_cities(raw_df)
        .withColumn("shift", explode(lit(list(layer_offsets.values()))))
        .withColumn("layer", 2 * unix_date("date") + col("shift"))
    )
    cluster_exprs = (
        F.max(when(col("shift") == offset, col("cluster"))).alias(name)
        for name, offset in layer_offsets.items()
    )
    cities_df = (
        with_clusters(layered_df, radius_km)
        .groupBy("date", "id", "point")
        .agg(*cluster_exprs)
    )
    return cities_df.groupBy("date", *layer_offsets).agg(
        F.min("id").alias("area_id"),
        count("*").alias("cities"),
        *(F.sum(col("point")[axis]).alias(axis) for axis in AXES),
    )


def _aggregate_system_days(areas_df: DataFrame) -> DataFrame:
    """Aggregate areas by system and day. A system is a connected component of linked areas."""
    systems_df = connected_components(areas_df.select("entered", "left")).toDF(
        "entered", "system"
    )
    by_system_day = join_lookup(areas_df, systems_df, ["entered"]).groupBy(
        "system", "date"
    )
    centroid = struct(*(F.sum(axis).alias(axis) for axis in AXES))
    return by_system_day.agg(
        F.min("area_id").alias("area_id"),
        count("*").alias("areas"),
        F.sum("cities").alias("cities"),
        F.round(latitude(centroid), 6).alias("lat"),
        F.round(longitude(centroid), 6).alias("lon"),
        (count_distinct("entered") < count("*")).alias("split"),
        (count_distinct("left") < count("*")).alias("merging"),
    )


def rain_systems(
    raw_df: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return the trajectory of every rain system, with one row per system and day.

    An area is linked to the previous day's areas within `radius_km` of it. `system_id` combines the
    first date and that date's minimum city ID. `lat` and `lon` are the centroid of the rainy
    cities, and `moved_km`, `speed_kmh` and `heading` describe its movement since the previous day.
    `split` means that several of the day's areas share a predecessor, and `merged` that several of
    the previous day's areas have combined. The last four columns summarize the system's lifetime.
    """
    areas_df = materialize(
        _build_areas_with_transitions(raw_df.filter(col("dt") > 0), radius_km)
    )
    system_window = Window.partitionBy("system").orderBy("date")
    lifetime_window = system_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_coords = [col(name) for name in ("last_lat", "last_lon", "lat", "lon")]
    daily_df = (
        _aggregate_system_days(areas_df)
        .withColumns(
            {f"last_{name}": lag(name).over(system_window) for name in ("lat", "lon")}
        )
        .withColumn("moved_km", F.round(distance_km(*segment_coords), 3))
    )
    speed = col("moved_km") / 24
    id_parts = (
        first(name).over(lifetime_window).cast("string") for name in ("date", "area_id")
    )
    return daily_df.select(
        concat_ws("/", *id_parts).alias("system_id"),
        "date",
        "areas",
        "cities",
        "lat",
        "lon",
        "moved_km",
        speed.alias("speed_kmh"),
        when(col("moved_km") > 0, F.round(bearing(*segment_coords), 1)).alias(
            "heading"
        ),
        "split",
        lag("merging", default=False).over(system_window).alias("merged"),
        F.min("date").over(lifetime_window).alias("first_date"),
        count("*").over(lifetime_window).cast("int").alias("lifetime_days"),
        coalesce(F.sum("moved_km").over(lifetime_window), lit(0.0)).alias("path_km"),
        avg(speed).over(lifetime_window).alias("mean_speed_kmh"),
    )


def rain_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring cities that had rain on the same day into connected areas."""
    return cluster_rain_areas(read_dataset(spark, data_dir, "raw_readings"))


def track_rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each rain system's path, speed and lifetime as its areas move, split and merge."""
    return rain_systems(read_dataset(spark, data_dir, "raw_readings"))
