"""Exact k-nearest neighbours on the globe, at any distance, without an all-pairs comparison.

1. Places with the same coordinates are grouped into one site. Only its lowest k + 1 ids can ever be
   neighbours.
2. Sites are sorted along a Z-order curve. The distances to adjacent sites on the curve give a search
   radius that is guaranteed to contain a site's true nearest neighbours.
3. Each site searches a grid whose cubes are just larger than its radius: fine in dense regions,
   coarse in sparse ones. Only a few sites in any cube can need a grid that coarse, so the number of
   pairs compared grows roughly linearly with the number of sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    conv,
    create_map,
    explode,
    floor,
    get,
    lag,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
)

from skyledger.functions.geometry import (
    AXES,
    point_to_box,
    chord_length,
    point_to_cell_id,
    distance_km,
    squared_chord,
    unit_vector,
)
from skyledger.operators.grid import explode_to_grid_cubes
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranking import get_top_n_per_key
from skyledger.runtime import materialize

# Distances are rounded to the metre, so a slightly farther site can still tie and rank first by id.
_DISTANCE_DECIMALS = 3
_TIE_MARGIN = chord_length(0.002)
_UNIT_SPHERE_DIAMETER = 2.0
_Z_ORDER_BITS = 20
_MAX_SHARDS = 1024


def _z_order_index(point: Column) -> Column:
    """Return the Z-order index. Parsing binary digits as octal spaces them out for interleaving."""
    scale = (2**_Z_ORDER_BITS - 1) / _UNIT_SPHERE_DIAMETER
    axis_bits = (F.bin(floor((point[axis] + 1) * scale)) for axis in AXES)
    return sum(
        conv(bits, 8, 10).cast("long") * 2**shift
        for shift, bits in enumerate(axis_bits)
    )


def _cube_side(level: Column) -> Column:
    return 4 * _UNIT_SPHERE_DIAMETER / F.pow(lit(4.0), level)


def _with_search_radius(sites_df: DataFrame, k: int) -> DataFrame:
    """Add a search `radius` containing at least `k` other places, and the matching grid `level`."""
    point = col("point")
    z_order_window = Window.partitionBy("stretch").orderBy("curve", "lat", "lon")
    adjacent_points = (
        lag(point, offset).over(z_order_window) for offset in range(-k, k + 1) if offset
    )
    adjacent_df = (
        sites_df.withColumn("curve", _z_order_index(point))
        .repartitionByRange("curve")
        .withColumn("stretch", spark_partition_id())
        .withColumn("beside", array_compact(array(*adjacent_points)))
    )
    distances = array_sort(
        transform("beside", lambda other: sqrt(squared_chord(point, other)))
    )
    num_needed = k + 1 - array_size("ids")
    distance_bound = when(num_needed == 0, 0.0).otherwise(
        get(distances, num_needed - 1)
    )
    radius = coalesce(distance_bound, lit(_UNIT_SPHERE_DIAMETER)) + _TIE_MARGIN
    level = floor(log(4.0, 2 * _UNIT_SPHERE_DIAMETER / col("radius"))).cast("int")
    return adjacent_df.select(*sites_df.columns, radius.alias("radius")).withColumn(
        "level", level
    )


def _candidates(sites_df: DataFrame) -> DataFrame:
    """Pair each site's `lat` and `lon` with every place within its radius, including its own."""
    # There are at most a dozen levels. Where a few sites query many targets, as on coarse grids,
    # the cubes are salted into shards and each query is replicated to all of them.
    level_counts = dict(sites_df.groupBy("level").count().collect()) or {0: 1}
    num_sites = sum(level_counts.values())
    shards_by_level = {
        level: min(_MAX_SHARDS, 1 + num_sites // (32 * n))
        for level, n in level_counts.items()
    }
    shard_count = create_map(
        *(lit(v) for item in shards_by_level.items() for v in item)
    )[col("level")]

    point = col("point")
    cube_size = _cube_side(col("level"))
    queries_df = explode_to_grid_cubes(
        sites_df.drop("ids"), point_to_box(point), col("radius"), cube_size
    ).withColumn("shard", explode(sequence(lit(0), shard_count - 1)))
    targets_df = sites_df.withColumn(
        "level", explode(lit(list(shards_by_level)))
    ).select(
        "level",
        point_to_cell_id(point, cube_size).alias("cube"),
        pmod(F.hash(point), shard_count).alias("shard"),
        struct("lat", "lon", "point", "ids").alias("other"),
    )
    pairs_df = queries_df.join(targets_df, ["level", "cube", "shard"]).filter(
        squared_chord(point, col("other.point")) <= col("radius") * col("radius")
    )
    distance = distance_km(*map(col, ("lat", "lon", "other.lat", "other.lon")))
    return pairs_df.select(
        "lat",
        "lon",
        F.round(distance, _DISTANCE_DECIMALS).alias("distance_km"),
        explode("other.ids").alias("neighbour_id"),
    )


def find_nearest_neighbours(places_df: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest other places for each (`id`, `lat`, `lon`); lower ids break ties."""
    coord_cols = ["lat", "lon"]
    # Normalize longitude at the poles, where all longitudes refer to the same position.
    lon = when(F.abs("lat") == 90, 0.0).otherwise(col("lon")).alias("lon")
    places_df = materialize(places_df.select("id", "lat", lon))
    sites_df = (
        get_top_n_per_key(places_df, coord_cols, ["id"], k + 1, "place")
        .groupBy(*coord_cols)
        .agg(collect_list("id").alias("ids"))
        .withColumn("point", unit_vector(col("lat"), col("lon")))
    )
    candidates_df = _candidates(materialize(_with_search_radius(sites_df, k)))

    order_cols = ["distance_km", "neighbour_id"]
    top_candidates_df = (
        get_top_n_per_key(candidates_df, coord_cols, order_cols, k + 1, "place")
        .groupBy(*coord_cols)
        .agg(sort_array(collect_list(struct(*order_cols))).alias("shortlist"))
    )
    neighbours = F.filter("shortlist", lambda entry: entry["neighbour_id"] != col("id"))
    ranked_df = join_lookup(places_df, top_candidates_df, coord_cols).select(
        "id", posexplode(F.slice(neighbours, 1, k)).alias("index", "entry")
    )
    rank = (col("index") + 1).alias("neighbour_rank")
    return ranked_df.select("id", rank, "entry.neighbour_id", "entry.distance_km")
