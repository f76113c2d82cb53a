"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into its first neighbour in a random ordering. This shrinks the
graph by a constant factor regardless of topology, so even a long chain takes O(log n) iterations.
The algorithm stops when no edges remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from skyledger.operators.joins import join_lookup
from skyledger.runtime import materialize, temporary_tables


def _select_representatives(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum-rank node among itself and its neighbours.

    Each ordering is used for two iterations, the number needed to contract a star graph. The first
    ordering is by id, because callers often link nodes to the smallest id in their group.
    """
    left, right = col("left"), col("right")
    ranks = [
        xxhash64(endpoint, lit(iteration // 2)) if iteration > 1 else endpoint
        for endpoint in (left, right)
    ]
    candidates_df = edges_df.select(
        explode(array(left, right)).alias("node"),
        when(ranks[0] < ranks[1], left).otherwise(right).alias("choice"),
        least(*ranks).alias("rank"),
    )
    return candidates_df.groupBy("node").agg(min_by("choice", "rank").alias("parent"))


def _contract_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    for endpoint in ("left", "right"):
        edges_df = join_lookup(
            edges_df, parents_df.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    endpoints = ("new_left", "new_right")
    normalized_df = edges_df.select(
        least(*endpoints).alias("left"), greatest(*endpoints).alias("right")
    )
    return normalized_df.filter(col("left") != col("right")).distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in `edges_df` (two bigint columns) with its `component` representative."""
    with temporary_tables(edges_df.sparkSession, "components") as checkpoint:
        edges_df = checkpoint(
            edges_df.toDF("left", "right").filter(col("left") != col("right"))
        )
        parent_dfs: list[DataFrame] = []
        while not edges_df.isEmpty():
            parent_dfs.append(
                checkpoint(_select_representatives(edges_df, len(parent_dfs)))
            )
            edges_df = checkpoint(_contract_edges(edges_df, parent_dfs[-1]))

        labels_df = (parent_dfs.pop() if parent_dfs else edges_df).toDF(
            "node", "component"
        )
        for parents_df in reversed(parent_dfs):
            joined_df = join_lookup(
                parents_df, labels_df.toDF("parent", "component"), ["parent"], "left"
            )
            component = coalesce("component", "parent").alias("component")
            labels_df = checkpoint(joined_df.select("node", component))
        return materialize(labels_df)
