"""Climate zones: cities clustered by mean temperature, its variability and rain frequency."""

from __future__ import annotations

from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    stddev_pop,
)

from skyledger.operators.readings import any_rain, get_plausible_temperatures
from skyledger.runtime import materialize, new_work_path
from skyledger.sources.datasets import read_dataset
from skyledger.sources.snapshots import SnapshotTable

CLIMATE_FEATURES = ("mean_temp", "sd_temp", "rain_share")

# A standard deviation below this is rounding noise in a feature that is constant across cities.
_MIN_STDDEV = 1e-9


def compute_climate_features(raw_df: DataFrame, min_readings: int = 10) -> DataFrame:
    """Return the `CLIMATE_FEATURES` of each city with at least `min_readings` plausible readings."""
    readings_df = get_plausible_temperatures(raw_df, any_rain())
    city_stats_df = readings_df.groupBy("id").agg(
        count("*").alias("readings"),
        avg("temp").alias("mean_temp"),
        stddev_pop("temp").alias("sd_temp"),
        avg(col("rainy").cast("double")).alias("rain_share"),
    )
    return city_stats_df.filter(col("readings") >= min_readings).drop("readings")


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (col(feature) - mean) * scale
        for feature, mean, scale in zip(CLIMATE_FEATURES, means, scales)
    ]


def _fit_kmeans(vectors_df: DataFrame, num_zones: int, seed: int) -> list[list[float]]:
    """Fit k-means and return the sorted centroids. MLlib needs at least two distinct points."""
    model = KMeans(k=num_zones, seed=seed, maxIter=100, tol=5e-3).fit(
        vectors_df.toDF("features")
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


class ClimateZones:
    """K-means on standardized features. Each centroid is saved with the scaling parameters."""

    _SCHEMA = (
        "zone INT, centre ARRAY<DOUBLE>, means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = SnapshotTable(spark, path)

    def fit(self, features_df: DataFrame, num_zones: int = 6, seed: int = 1) -> Self:
        """Fit and save zones from `compute_climate_features`, numbered coldest to warmest."""
        stat_exprs = (
            array(*map(agg_fn, CLIMATE_FEATURES)) for agg_fn in (avg, stddev_pop)
        )
        num_cities, means, stddevs = features_df.agg(count("*"), *stat_exprs).first()
        rows = []
        if num_cities:
            scales = [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs]
            vectors_df = features_df.select(
                array_to_vector(array(*_standardize_features(means, scales)))
            )
            centroids = (
                _fit_kmeans(vectors_df, num_zones, seed)
                if any(scales)
                else [[0.0] * len(CLIMATE_FEATURES)]
            )
            rows = [
                (zone, centroid, means, scales)
                for zone, centroid in enumerate(centroids)
            ]
        self.table.replace(
            self.spark.createDataFrame(rows, self._SCHEMA).repartition(1)
        )
        return self

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add the `zone` with the nearest saved centroid. Also works for unseen cities."""
        squared_distances = []
        for zone in sorted(self.table.read().collect()):
            point = _standardize_features(zone["means"], zone["scales"])
            squared_distances.append(
                sum(
                    F.pow(value - coord, 2)
                    for value, coord in zip(point, zone["centre"])
                )
            )
        distance_array = array(*squared_distances).cast("array<double>")
        nearest_zone = array_position(distance_array, array_min(distance_array)) - 1
        return features_df.withColumn("zone", nearest_zone.cast("int"))


def climate_zones(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Cluster cities into six zones by mean temperature, its variability and rain frequency."""
    features_df = materialize(
        compute_climate_features(read_dataset(spark, data_dir, "raw_readings"))
    )
    model = ClimateZones(spark, path or new_work_path(spark, "climate_zones"))
    return model.fit(features_df).assign(features_df)
