"""Many-to-one lookup join for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup_df` with few rows per key, without sending a hot key to one task.

    Spark broadcasts the lookup table if its runtime size allows, and otherwise splits the skewed
    partitions of `df`. However, it skips the split when an upstream or downstream operator shares
    the join's partitioning. Adding a hash of the keys to the join condition prevents that and
    speeds up the sort. Key comparison is null-safe.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    lookup_keys = [
        col(key_aliases[key]).try_cast(df.schema[key].dataType) for key in keys
    ]
    join_conditions = [xxhash64(*keys) == xxhash64(*lookup_keys)]
    join_conditions += [
        col(key).eqNullSafe(lookup_key) for key, lookup_key in zip(keys, lookup_keys)
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
