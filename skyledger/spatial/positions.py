"""City coordinates derived from raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from skyledger.functions.geometry import unit_vector
from skyledger.operators.readings import filter_not_null

# Cities within this distance are expected to have similar weather.
NEIGHBOUR_RADIUS_KM = 50.0


def get_city_positions(raw_df: DataFrame) -> DataFrame:
    """Return each city's latest valid position as `lat`, `lon` and the unit vector `point`."""
    lat, lon = col("lat"), col("lon")
    valid_df = filter_not_null(raw_df, "id", "dt").filter(
        lat.between(-90, 90) & lon.between(-180, 180)
    )
    # A hash aggregate first reduces the readings to each city's few distinct positions.
    positions_df = valid_df.groupBy("id", "lat", "lon").agg(F.max("dt").alias("dt"))
    latest_df = positions_df.groupBy("id").agg(
        F.max(struct("dt", "lat", "lon")).alias("last")
    )
    return latest_df.select("id", "last.lat", "last.lon").withColumn(
        "point", unit_vector(lat, lon)
    )
