"""Exact medians of groups of any size.

Spark's exact percentile collects all of a group's distinct values in one task. This module first
builds a histogram, uses its cumulative counts to find the bins containing the middle ranks, and
sorts only the values in those bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from skyledger.functions import exact


def _histogram_bin(value: Column) -> Column:
    """Return an order-preserving bin index. Bin width is 1 near zero and 3% of large values."""
    return (signum(value) * floor(log1p(F.abs(value) / 32) * 32)).cast("int")


def _count_before(keys: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("count").over(window) - col("count")


def _contains_rank(rank: Column) -> Column:
    return (col("before") < rank) & (rank <= col("before") + col("count"))


def compute_medians(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the `size` and exact decimal `median` of each group, weighting rows by `count`.

    Keys and values must not be null.
    """
    has_lower = _contains_rank(ceil(col("size") / 2))
    has_upper = _contains_rank(floor(col("size") / 2) + 1)
    binned_df = counts_df.select(
        *keys, value_col, "count", _histogram_bin(col(value_col)).alias("bin")
    )
    group_size = F.sum("count").over(Window.partitionBy(*keys))
    median_bins_df = (
        binned_df.groupBy(*keys, "bin")
        .agg(F.sum("count").alias("count"))
        .withColumns({"before": _count_before(keys, "bin"), "size": group_size})
        .filter(has_lower | has_upper)
        .drop("count")
    )
    middle_values = (
        F.max(when(has_rank, col(value_col))) for has_rank in (has_lower, has_upper)
    )
    return (
        binned_df.join(median_bins_df, [*keys, "bin"])
        .withColumn("before", col("before") + _count_before([*keys, "bin"], value_col))
        .groupBy(*keys)
        .agg(
            F.max("size").alias("size"), exact.midpoint(*middle_values).alias("median")
        )
    )
