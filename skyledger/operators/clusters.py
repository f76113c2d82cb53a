"""Single-linkage clustering with a distance threshold, for rows whose `point` is a unit vector."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from skyledger.functions.geometry import (
    AXES,
    bounding_box,
    chord_length,
    point_to_cell_id,
    squared_chord,
    squared_box_distance,
)
from skyledger.operators.components import connected_components
from skyledger.operators.grid import explode_to_grid_cubes
from skyledger.operators.joins import join_lookup
from skyledger.runtime import materialize


def _bounding_box_and_sample() -> tuple[Column, Column]:
    """Return aggregate expressions for a group's bounding `box` and one `sample` point."""
    point = col("point")
    sample = struct(
        *(min_by(point[axis], xxhash64(point)).alias(axis) for axis in AXES)
    )
    return bounding_box(point).alias("box"), sample.alias("sample")


def _prune_pairs_by_bounds(pairs_df: DataFrame, radius: float) -> DataFrame:
    """Keep pairs of parts with boxes within `radius`, flagged `proven` if their samples are too."""
    is_connected = (
        squared_chord(col("sample"), col("other_sample")) <= radius**2
    ).alias("proven")
    candidates_df = pairs_df.filter(
        squared_box_distance(col("box"), col("other_box")) <= radius**2
    )
    return materialize(
        candidates_df.select("cell", "other", "part", "other_part", is_connected)
    )


def _resolve_candidate_pairs(
    pairs_df: DataFrame, points_df: DataFrame, radius: float
) -> DataFrame:
    """Return the cell pairs from `_prune_pairs_by_bounds` that have a point pair within `radius`.

    Unresolved parts are subdivided, and most of the resulting pairs are pruned by distance. Parts
    with a single position always resolve, so two dense cells never need an all-pairs comparison.
    """
    edges_df, cell_size = pairs_df.filter("proven").select("cell", "other"), radius
    while not (unresolved_df := pairs_df.filter("NOT proven")).isEmpty():
        cell_size /= 5
        active_parts_df = unresolved_df.select(
            explode(array("part", "other_part")).alias("part")
        )
        subpart_id = xxhash64(
            "part", *(floor(col("point")[axis] / cell_size) for axis in AXES)
        )
        points_df = join_lookup(
            points_df, active_parts_df.distinct(), ["part"], "left_semi"
        )
        points_df = materialize(
            points_df.withColumns({"whole": col("part"), "part": subpart_id})
        )
        parts_df = points_df.groupBy("whole", "part").agg(*_bounding_box_and_sample())
        other_parts_df = parts_df.toDF(*(f"other_{name}" for name in parts_df.columns))
        parent_pairs_df = unresolved_df.drop("proven").toDF(
            "cell", "other", "whole", "other_whole"
        )
        pairs_df = _prune_pairs_by_bounds(
            parent_pairs_df.join(parts_df, "whole").join(other_parts_df, "other_whole"),
            radius,
        )
        new_edges_df = pairs_df.filter("proven").select("cell", "other").distinct()
        edges_df = edges_df.union(new_edges_df)
        pairs_df = join_lookup(pairs_df, new_edges_df, ["cell", "other"], "left_anti")
    return edges_df


def _find_connected_cells(
    cells_df: DataFrame, points_df: DataFrame, radius: float
) -> DataFrame:
    """Return the cell pairs, as `cell` and `other`, that have a point pair within `radius`."""
    cube_size = 4 * radius
    # The other cell is indexed by its low corner, which may be one cell width farther away.
    left_df = explode_to_grid_cubes(
        cells_df, col("box"), radius * (1 + 1 / math.sqrt(3)), cube_size
    )
    right_df = cells_df.select(
        point_to_cell_id(col("box.low"), cube_size).alias("cube"),
        col("layer"),
        col("cell").alias("other"),
        col("box").alias("other_box"),
        col("sample").alias("other_sample"),
    )
    # A cube holds at most about a hundred cells per layer, regardless of point density.
    pairs_df = left_df.join(right_df, ["layer", "cube"]).filter(
        col("cell") < col("other")
    )
    pairs_df = pairs_df.withColumns({"part": col("cell"), "other_part": col("other")})
    return _resolve_candidate_pairs(
        _prune_pairs_by_bounds(pairs_df, radius),
        points_df.withColumnRenamed("cell", "part"),
        radius,
    )


def with_clusters(df: DataFrame, radius_km: float) -> DataFrame:
    """Add a `cluster` id shared by rows of one `layer` connected by hops of up to `radius_km`.

    Rows are bucketed into grid cells small enough that all points in a cell are connected. Edges
    are then built only between cells, which avoids enumerating point pairs in dense regions.
    """
    radius = chord_length(radius_km)
    bucketed_df = materialize(
        df.withColumn("_spot", point_to_cell_id(col("point"), radius / math.sqrt(3)))
    )
    cells_df = materialize(
        bucketed_df.groupBy("layer", "_spot")
        .agg(*_bounding_box_and_sample())
        .withColumn("cell", monotonically_increasing_id())
    )
    points_df = join_lookup(
        bucketed_df, cells_df.select("layer", "_spot", "cell"), ["layer", "_spot"]
    )
    edges_df = _find_connected_cells(
        cells_df, points_df.select("cell", "point"), radius
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "cell")
    labels_df = cells_df.join(components_df, "cell", "left").select(
        "layer", "_spot", coalesce("component", "cell").alias("cluster")
    )
    return join_lookup(bucketed_df, labels_df, ["layer", "_spot"]).drop("_spot")
