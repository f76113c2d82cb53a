"""Same-day aggregates within a fixed radius, computed without materializing point pairs.

*Centres* are the query points and *members* are the points being aggregated. Centres are
partitioned into tiles: a grid cube, or one band of a dense cube. Each member is replicated to the
tiles that may be within its radius. A task holds one tile's centres in memory at a time and streams
the members, so their number is not limited by memory.

Members in range of an entire group of centres are summed once for that group, and only those near
the radius boundary are checked individually. For n locations in one dense cube, both shuffle size
and computation are therefore O(n * sqrt(n)).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    size,
    sqrt,
    struct,
    unix_date,
    when,
)

from skyledger.functions.geometry import (
    AXES,
    point_to_box,
    bounding_box,
    chord_length,
    point_to_cell_id,
    squared_box_distance,
)
from skyledger.operators.grid import explode_to_grid_cubes
from skyledger.runtime import materialize, estimate_num_partitions

# The Earth's surface intersects fewer than 80,000 cubes with this side length.
_MIN_CUBE_KM = 100

_TILE_KEY = ["cube", "band", "day"]
_NUMERIC_COLUMNS = [*AXES, "day", "weight", "value"]
_POINT, _WEIGHT, _VALUE = slice(0, 3), 4, 5

# Dense cubes are split into at most this many bands, along a direction unaligned with map grids.
_NUM_QUANTILES = 256
_PROJECTION_VECTOR = {"x": 0.48, "y": 0.6, "z": 0.64}

_MAX_MATRIX_ELEMENTS = 50_000


def _in_range(centres: np.ndarray, points: np.ndarray, reach: float) -> np.ndarray:
    return centres @ points.T >= 1 - reach**2 / 2


def sum_within_radius(
    centres: np.ndarray, points: np.ndarray, values: np.ndarray, reach: float
) -> np.ndarray:
    """For each centre, sum the `values` of the `points` within chord distance `reach`."""
    if len(centres) * len(points) <= _MAX_MATRIX_ELEMENTS or len(centres) == 1:
        return _in_range(centres, points, reach) @ values
    centroid = centres.mean(axis=0)
    radius = np.linalg.norm(centres - centroid, axis=1).max() + 1e-9
    signed_distance = np.linalg.norm(points - centroid, axis=1) - reach
    near_boundary = np.abs(signed_distance) <= radius
    sums = np.empty((len(centres), *values.shape[1:]))
    for half in np.array_split(
        centres[:, np.ptp(centres, axis=0).argmax()].argsort(), 2
    ):
        sums[half] = sum_within_radius(
            centres[half], points[near_boundary], values[near_boundary], reach
        )
    return sums + values[signed_distance < -radius].sum(axis=0)


class _TileAggregator(ABC):
    """Aggregation state for one tile's centres, which are rows of `_NUMERIC_COLUMNS`."""

    passes: ClassVar[int]
    outputs: ClassVar[tuple[str, ...]]

    def __init__(self, centres: np.ndarray, reach: float):
        self.centres = centres
        self.reach = reach
        self.size = np.zeros(len(centres))

    @abstractmethod
    def visit(self, pass_number: int, members: np.ndarray) -> None:
        """Process a batch of members: rows of `_NUMERIC_COLUMNS` in ascending order of value."""

    @abstractmethod
    def results(self) -> tuple[np.ndarray, ...]:
        """Return the `outputs` for each centre, with NaN representing null."""


class _MeanAggregator(_TileAggregator):
    passes = 1
    outputs = ("value",)

    def __init__(self, centres: np.ndarray, reach: float):
        super().__init__(centres, reach)
        self.total = np.zeros(len(centres))

    def visit(self, pass_number: int, members: np.ndarray) -> None:
        weights = members[:, _WEIGHT]
        terms = np.column_stack([weights, weights * members[:, _VALUE]])
        sums = sum_within_radius(
            self.centres[:, _POINT], members[:, _POINT], terms, self.reach
        )
        self.size += sums[:, 0]
        self.total += sums[:, 1]

    def results(self) -> tuple[np.ndarray, ...]:
        return (self.total / np.where(self.size > 0, self.size, np.nan),)


class _MedianAggregator(_TileAggregator):
    """Two-pass median: count each centre's members, then select the values at the middle ranks."""

    passes = 2
    outputs = ("size", "below", "middle", "above")

    def __init__(self, centres: np.ndarray, reach: float):
        super().__init__(centres, reach)
        self.seen = np.zeros(len(centres))
        self.picked = np.full((len(centres), 3), np.nan)

    def visit(self, pass_number: int, members: np.ndarray) -> None:
        batch_counts = self._count(self.centres[:, _POINT], members)
        if pass_number == 1:
            self.size += batch_counts
            return
        ranks = (self.size // 2 - self.seen)[:, None] + (0, 1, 2)
        in_batch = np.nonzero((ranks > 0) & (ranks <= batch_counts[:, None]))
        self.picked[in_batch] = self._pick(
            self.centres[in_batch[0], _POINT], ranks[in_batch], members
        )
        self.seen += batch_counts

    def results(self) -> tuple[np.ndarray, ...]:
        return self.size, self.picked

    def _count(self, points: np.ndarray, members: np.ndarray) -> np.ndarray:
        return sum_within_radius(
            points, members[:, _POINT], members[:, _WEIGHT], self.reach
        )

    def _pick(
        self, points: np.ndarray, ranks: np.ndarray, members: np.ndarray
    ) -> np.ndarray:
        """Binary search for the value at each point's rank among its in-range members."""
        if len(points) * len(members) <= _MAX_MATRIX_ELEMENTS or len(members) == 1:
            weights = (
                _in_range(points, members[:, _POINT], self.reach) * members[:, _WEIGHT]
            )
            return members[
                (weights.cumsum(axis=1) >= ranks[:, None]).argmax(axis=1), _VALUE
            ]
        lower, upper = np.array_split(members, 2)
        lower_counts = self._count(points, lower)
        in_lower = ranks <= lower_counts
        values = np.empty(len(points))
        values[in_lower] = self._pick(points[in_lower], ranks[in_lower], lower)
        values[~in_lower] = self._pick(
            points[~in_lower], (ranks - lower_counts)[~in_lower], upper
        )
        return values


def _aggregate_tiles(
    kind: type[_TileAggregator], reach: float, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Aggregate rows sorted by tile and `turn` (0 for centres, the pass number for members)."""
    columns = [*_NUMERIC_COLUMNS[:_VALUE], *kind.outputs]

    def build_results(tiles: list[_TileAggregator]) -> pd.DataFrame:
        rows = [
            np.column_stack((tile.centres[:, :_VALUE], *tile.results()))
            for tile in tiles
        ]
        return pd.DataFrame(
            np.vstack([np.empty((0, len(columns))), *rows]), columns=columns
        )

    tiles: list[_TileAggregator] = []
    current_key = None
    for batch in batches:
        keys = batch[[*_TILE_KEY, "turn"]].to_numpy()
        values = batch[_NUMERIC_COLUMNS].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        for (*key, pass_number), span in zip(
            keys[starts].tolist(), pairwise([*starts, len(keys)])
        ):
            rows = values[slice(*span)]
            if pass_number == 0:
                if key == current_key:
                    rows = np.vstack([tiles.pop().centres, rows])
                tiles.append(kind(rows, reach))
                current_key = key
            elif key == current_key:
                tiles[-1].visit(pass_number, rows)
        # Hold back the last tile, which may continue in the next batch.
        yield build_results(tiles[:-1])
        del tiles[:-1]
    yield build_results(tiles)


def _project_point(point: Column) -> Column:
    return sum(
        point[axis] * component for axis, component in _PROJECTION_VECTOR.items()
    )


def leave_one_out_median(excluded_value: Column) -> Column:
    """Compute the median from a `NeighbourhoodSearch.middles` row, omitting `excluded_value`."""
    below = col("below")
    middle = col("middle")
    above = col("above")
    lower = when(below < excluded_value, below).otherwise(middle)
    upper = when(middle < excluded_value, middle).otherwise(above)
    return when(col("size") % 2 == 0, lower).otherwise(lower / 2 + upper / 2)


class NeighbourhoodSearch:
    """Fixed-radius neighbour search within `radius_km` of any point in `places`.

    Centres and members need `point`, `date` and `weight` columns; members also need a non-null
    `value`. Each member is counted `weight` times. Each centre produces one output row that
    includes its three input columns. A cube with n locations is split into sqrt(n / `tile_size`)
    bands.
    """

    def __init__(self, places: DataFrame, radius_km: float, tile_size: int = 4096):
        self.reach = chord_length(radius_km)
        self.side = max(4 * self.reach, chord_length(_MIN_CUBE_KM))
        self.tasks = estimate_num_partitions(places.sparkSession, places.count())
        point = col("point")
        cubes = (
            places.select(point)
            .distinct()
            .groupBy(point_to_cell_id(point, self.side).alias("cube"))
        )
        bands = least(ceil(sqrt(count("*") / tile_size)), lit(_NUM_QUANTILES)).alias(
            "bands"
        )
        probabilities = lit(np.arange(_NUM_QUANTILES) / _NUM_QUANTILES)
        quantiles = percentile_approx(
            _project_point(point), probabilities, 4 * _NUM_QUANTILES
        ).alias("heights")
        cubes = cubes.agg(bands, quantiles, bounding_box(point).alias("box"))
        band_starts = F.filter(
            "heights", lambda _, i: i * cubes.bands % _NUM_QUANTILES < cubes.bands
        )
        # Safe to broadcast: the cube count is bounded by the Earth's size, not the location count.
        self.cubes = broadcast(
            materialize(cubes.select("cube", "box", band_starts.alias("begins")))
        )

    def beside(self, members: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Build a shuffle-free filter for rows in cubes within range of same-day `members`."""
        # Safe to broadcast: at most one row per cube and day.
        nearby_cubes = broadcast(
            self._spread(members).select("cube", "date").distinct()
        )

        def filter_nearby(df: DataFrame) -> DataFrame:
            with_cube = df.withColumn("cube", point_to_cell_id(col("point"), self.side))
            return with_cube.join(nearby_cubes, ["cube", "date"], "left_semi").select(
                df.columns
            )

        return filter_nearby

    def means(self, centres: DataFrame, members: DataFrame) -> DataFrame:
        """Return each centre with the weighted mean `value` of its members, or null if none."""
        return self._scan(_MeanAggregator, centres, members)

    def middles(self, centres: DataFrame, members: DataFrame) -> DataFrame:
        """Return each centre with its neighbourhood `size` and three central order statistics.

        With `h = size // 2`, `below`, `middle` and `above` are the values at ranks `h`, `h + 1` and
        `h + 2`. These are sufficient to compute the exact leave-one-out median for any member.
        """
        return self._scan(_MedianAggregator, centres, members).withColumn(
            "size", col("size").cast("long")
        )

    def _spread(self, members: DataFrame) -> DataFrame:
        point_box = point_to_box(col("point"))
        exploded = explode_to_grid_cubes(
            members, point_box, self.reach, self.side
        ).join(self.cubes, "cube")
        return exploded.where(
            squared_box_distance(point_box, col("box")) <= self.reach**2
        )

    def _scan(
        self, kind: type[_TileAggregator], centres: DataFrame, members: DataFrame
    ) -> DataFrame:
        point = col("point")
        band = size(F.filter("begins", lambda start: start <= _project_point(point)))
        tiled_centres = (
            centres.withColumn("cube", point_to_cell_id(point, self.side))
            .join(self.cubes, "cube")
            .withColumns({"band": greatest(band, lit(1)), "value": lit(None)})
        )
        bands = explode(sequence(lit(1), size("begins")))
        tiled_members = self._spread(members).withColumn("band", bands)
        columns = (
            "cube",
            "band",
            unix_date("date").alias("day"),
            "point.*",
            "weight",
            "value",
        )
        member_passes = sequence(lit(1), lit(kind.passes))
        pass_numbers = when(col("value").isNull(), lit([0])).otherwise(member_passes)
        schema = ", ".join(
            f"{name} DOUBLE" for name in (*_NUMERIC_COLUMNS[:_VALUE], *kind.outputs)
        )
        aggregated = (
            tiled_centres.select(*columns)
            .union(tiled_members.select(*columns))
            .repartition(self.tasks, *_TILE_KEY)
            .withColumn("turn", explode(pass_numbers))
            .sortWithinPartitions(*_TILE_KEY, "turn", "value")
            .mapInPandas(partial(_aggregate_tiles, kind, self.reach), schema)
        )
        day = date_from_unix_date(col("day").cast("int")).alias("date")
        return aggregated.select(
            struct(*AXES).alias("point"), day, "weight", *kind.outputs
        )
