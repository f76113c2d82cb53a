"""Approximate nearest neighbour search with a configurable approximation factor.

Vectors are grouped by nearest pivot, and large groups are split into blocks of bounded size. Each
query vector searches its own block first. It then probes the groups whose boundary is close enough
that they could improve the match by more than the tolerance. Blocks are searched by matrix
multiplication, and at most one match is emitted per query and block.

In high dimensions this bound is conservative: most candidate groups contain no better match. When
some misses are acceptable, a full search on a sample first calibrates how far probing needs to
extend. This leaves only a few probes per vector, regardless of the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.operators.joins import join_lookup
from skyledger.runtime import materialize, estimate_num_partitions
from skyledger.sources.tables import empty_table

# Cap the number of pivots because they and their group sizes are sent to every task.
_MAX_PIVOTS = 32_768
_MAX_MATRIX_ELEMENTS = 2_000_000
_CALIBRATION_SAMPLE_SIZE = 1_000

Batches = Iterator[pd.DataFrame]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, centring the inputs to keep small distances accurate."""
    centre = right.mean(axis=0)
    left, right = left - centre, right - centre
    sq_dists = (-2 * left) @ right.T
    sq_dists += (right**2).sum(axis=1)
    sq_dists += (left**2).sum(axis=1)[:, None]
    return sq_dists


def _iter_chunks(
    rows: pd.DataFrame, num_candidates: int
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // num_candidates)
    for start in range(0, len(rows), chunk_size):
        chunk = rows.iloc[start : start + chunk_size]
        yield chunk, np.stack(chunk["vector"])


def _assign_nearest_pivot(pivots: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        for rows, vectors in _iter_chunks(batch, len(pivots)):
            yield rows.assign(pivot=_squared_distances(vectors, pivots).argmin(axis=1))


def _route_to_candidate_groups(
    pivots: np.ndarray, limit: float, batches: Batches
) -> Batches:
    """Emit each row once for every group whose `remoteness` is at most `limit`.

    `remoteness` is the distance to the group's boundary divided by the row's `target` distance.
    Above 1, the group cannot contain a vector within the target distance.
    """
    for batch in batches:
        for rows, vectors in _iter_chunks(batch, len(pivots)):
            sq_dists = _squared_distances(vectors, pivots)
            pivot_dists = np.sqrt(
                _squared_distances(pivots[sq_dists.argmin(axis=1)], pivots).clip(1e-12)
            )
            boundary_dists = (sq_dists - sq_dists.min(axis=1, keepdims=True)) / (
                2 * pivot_dists
            )
            relative_dists = boundary_dists / rows["target"].to_numpy()[:, None].clip(
                1e-100
            )
            row_idx, pivot_idx = np.nonzero(relative_dists <= limit)
            probes = rows[["id", "vector"]].iloc[row_idx]
            yield probes.assign(
                pivot=pivot_idx, remoteness=relative_dists[row_idx, pivot_idx]
            )


def _search_blocks(batches: Batches) -> Batches:
    """Match each query row (non-null `remoteness`) to the nearest other vector in its block.

    A block's indexed vectors must precede its queries. Only one block is held in memory at a time;
    queries are streamed, so there can be any number of them.
    """
    current_block, ids, vectors = None, None, None
    for batch in batches:
        for key, rows in batch.groupby(["pivot", "shard"], sort=False):
            if key != current_block:
                num_dims = len(rows["vector"].iloc[0])
                current_block = key
                ids = np.empty(0, np.int64)
                vectors = np.empty((0, num_dims))
            is_indexed = rows["remoteness"].isna()
            ids = np.concatenate([ids, rows["id"][is_indexed]])
            vectors = np.vstack([vectors, *rows["vector"][is_indexed]])
            if not len(ids):
                continue
            for queries, query_vectors in _iter_chunks(rows[~is_indexed], len(ids)):
                query_ids = queries["id"].to_numpy()
                sq_dists = _squared_distances(query_vectors, vectors)
                sq_dists[query_ids[:, None] == ids] = np.inf
                best = sq_dists.argmin(axis=1)
                matches = queries[["id", "remoteness"]].assign(
                    distance=np.linalg.norm(query_vectors - vectors[best], axis=1),
                    similar_id=ids[best],
                )
                yield matches[query_ids != ids[best]]


def _sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    return df.orderBy(xxhash64("id", lit(seed))).limit(size)


class _BlockIndex:
    """An index of distinct vectors (`residents`), partitioned into blocks around sampled pivots."""

    _PLACED = "id BIGINT, vector ARRAY<DOUBLE>, pivot INT"

    def __init__(self, points: DataFrame, count: int, block_size: int):
        self.tasks = estimate_num_partitions(points.sparkSession, count)
        num_pivots = min(_MAX_PIVOTS, math.isqrt(count))
        self.pivots = np.array(
            [row["vector"] for row in _sample(points, num_pivots, seed=1).collect()]
        )
        assigned = materialize(
            points.mapInPandas(
                partial(_assign_nearest_pivot, self.pivots), self._PLACED
            )
        )
        num_shards = ceil(F.count("*") / block_size).alias("shards")
        self.groups = broadcast(materialize(assigned.groupBy("pivot").agg(num_shards)))
        shard = pmod(F.hash("id"), "shards")
        self.residents = assigned.join(self.groups, "pivot").withColumn("shard", shard)

    def search_own(self) -> DataFrame:
        """Find each indexed vector's nearest neighbour within its own block, if it has one."""
        return self._search(self.residents.withColumn("remoteness", lit(0.0)))

    def search_around(self, queries: DataFrame, limit: float) -> DataFrame:
        """Find each query's best match in every block whose `remoteness` is at most `limit`."""
        route = partial(_route_to_candidate_groups, self.pivots, limit)
        probes = queries.mapInPandas(route, f"{self._PLACED}, remoteness DOUBLE")
        shard = explode(sequence(lit(0), col("shards") - 1))
        return self._search(
            probes.join(self.groups, "pivot").withColumn("shard", shard)
        )

    def _search(self, queries: DataFrame) -> DataFrame:
        columns = ("pivot", "shard", "id", "vector")
        match_schema = (
            "id BIGINT, remoteness DOUBLE, distance DOUBLE, similar_id BIGINT"
        )
        return (
            queries.select(*columns, "remoteness")
            .unionByName(self.residents.select(*columns), allowMissingColumns=True)
            .repartition(self.tasks, "pivot", "shard")
            .sortWithinPartitions("pivot", "shard", col("remoteness").isNotNull())
            .mapInPandas(_search_blocks, match_schema)
        )


def _calibrate_search_limit(
    sample_matches: DataFrame, tolerance: float, miss_rate: float
) -> float:
    """Estimate the limit at which all but `miss_rate` of sampled queries match within tolerance."""
    min_distance = F.min("distance").over(Window.partitionBy("id"))
    acceptable = sample_matches.withColumn(
        "good", col("distance") <= tolerance * min_distance
    ).where("good")
    required_limits = acceptable.groupBy("id").agg(F.min("remoteness").alias("needed"))
    # Add an epsilon so that rounding error cannot exclude the probe that determined the limit.
    return (
        required_limits.agg(percentile_approx("needed", 1 - miss_rate)).first()[0]
        + 1e-9
    )


def _find_nearest_distinct(
    points: DataFrame, tolerance: float, miss_rate: float, block_size: int
) -> DataFrame:
    count = points.count()
    if count < 2:
        return empty_table(
            points.sparkSession, "id BIGINT, similar_id BIGINT, distance DOUBLE"
        )
    index = _BlockIndex(points, count, block_size)
    local_matches = materialize(index.search_own())
    target = coalesce(col("distance") / tolerance, lit(math.inf)).alias("target")
    queries = points.join(local_matches, "id", "left").select("id", "vector", target)

    limit = 1.0
    if miss_rate:
        sample_matches = index.search_around(
            _sample(queries, _CALIBRATION_SAMPLE_SIZE, seed=2), limit
        )
        limit = _calibrate_search_limit(sample_matches, tolerance, miss_rate)
    matches = local_matches.union(index.search_around(queries, limit))
    best = matches.groupBy("id").agg(
        F.min(struct("distance", "similar_id")).alias("best")
    )
    return best.select("id", "best.similar_id", "best.distance")


def find_most_similar(
    vectors: DataFrame,
    tolerance: float = 1.0,
    miss_rate: float = 0.0,
    block_size: int = 8192,
) -> DataFrame:
    """For each `id` and `vector`, find a neighbour `similar_id` and its exact Euclidean `distance`.

    The distance is at most `tolerance` times the true nearest neighbour distance, except for a
    fraction of about `miss_rate` of the vectors, which get a more distant match. The search is
    exact by default. Duplicate vectors are searched once and matched to each other.
    """
    vectors = materialize(vectors)
    distinct = materialize(
        vectors.groupBy("vector").agg(
            F.min("id").alias("id"), F.max("id").alias("last_id")
        )
    )
    matches = _find_nearest_distinct(
        distinct.select("id", "vector"), tolerance, miss_rate, block_size
    )

    duplicate_groups = distinct.where(col("id") != col("last_id"))
    duplicates = join_lookup(
        vectors, duplicate_groups.withColumnRenamed("id", "first_id"), ["vector"]
    )
    match_id = when(col("id") == col("first_id"), col("last_id")).otherwise(
        col("first_id")
    )
    return matches.join(duplicate_groups, "id", "left_anti").union(
        duplicates.select("id", match_id, lit(0.0))
    )
