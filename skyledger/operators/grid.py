"""Replication of rows to nearby grid cubes, which turns a distance search into an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from skyledger.functions.geometry import AXES, grid_cell_id


def explode_to_grid_cubes(
    df: DataFrame, box: Column, radius: Column | float, cube_size: Column | float
) -> DataFrame:
    """Explode each row into one row per grid `cube` within `radius` of its bounding `box`."""
    exploded_df = df
    for axis in AXES:
        bounds = (box["low"][axis] - radius, box["high"][axis] + radius)
        indexes = sequence(*(floor(bound / cube_size) for bound in bounds))
        exploded_df = exploded_df.withColumn(f"_{axis}", explode(indexes))
    cube_id = grid_cell_id(*(col(f"_{axis}") for axis in AXES))
    return exploded_df.select(*df.columns, cube_id.alias("cube"))
