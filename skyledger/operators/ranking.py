"""Argmin, argmax and top-N operators that avoid sorting a whole group or table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, positive, struct, when


def _argmin_non_null(sort_key: Column, value: Column, name: Column) -> Column:
    entry = struct(sort_key, name.isNull(), name.alias("name"), value.alias("value"))
    return F.min(when(value.isNotNull(), entry))


def highest(value: Column, name: Column) -> Column:
    """Aggregate to a struct of the maximum non-null `value` and its `name`, or null if none exists.

    Ties are broken by name in ascending order, nulls last.
    """
    return _argmin_non_null(-value, value, name)


def lowest(value: Column, name: Column) -> Column:
    """Aggregate like `highest`, but select the minimum value."""
    return _argmin_non_null(positive(value), value, name)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the maximum `order_by` values for each key, ranking nulls lowest.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_best")
    )
    return max_rows.select(*keys, "_best.*").select(df.columns)


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by` and numbered from 1 in `rank_column`.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled
    in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
