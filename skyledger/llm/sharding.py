"""Uniform shuffle into exactly sized shards using a communication matrix (Gustedt, 2008).

Under a uniform permutation, the row counts sent from each source partition to each target follow
the multivariate hypergeometric distribution, so that matrix is sampled first. Each source then
permutes its rows and routes them according to its matrix row, and each target permutes its input.
The rows are exchanged once, with no global sort. A target is a bounded block of one shard, so no
task holds a whole shard. All steps, including sampling, use built-in SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skyledger.runtime import materialize, estimate_num_partitions

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_PARTITION_ID_STRIDE = 1 << 33

_MAX_BROADCAST_CELLS = 4_000_000


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes among `draws` of `total` items, deterministically per `key`.

    Log-probabilities are accumulated from consecutive probability ratios, and the Gumbel-max trick
    gives an exact sample. Outcomes too unlikely to be selected with 52-bit noise are skipped.
    """
    p = successes / greatest(total, lit(1))
    variance = draws * p * (1 - p) * (total - draws) / greatest(total - 1, lit(1))
    radius = 12 * sqrt(variance) + 20
    lower = greatest(lit(0), draws - (total - successes), floor(draws * p - radius))
    upper = least(successes, draws, ceil(draws * p + radius))

    def update_argmax(state: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, outcome), 12) + 0.5) / 2.0**52
        candidate = struct(
            (state.weight - log(-log(uniform))).alias("a"), outcome.alias("b")
        )
        ratio = (successes - outcome) / (outcome + 1) * (draws - outcome)
        ratio /= total - successes - draws + outcome + 1
        return struct(
            (state.weight + log(ratio)).alias("weight"),
            greatest(state.best, candidate).alias("best"),
        )

    null_candidate = lit(None).cast("STRUCT<a DOUBLE, b BIGINT>")
    initial_state = struct(lit(0.0).alias("weight"), null_candidate.alias("best"))
    return aggregate(sequence(lower, upper), initial_state, update_argmax).best.b


def _array_sum(counts: Column | str) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)


def _allocate_draws(nodes_df: DataFrame, seed: int) -> DataFrame:
    """Add `taken`, the allocation of a node's `draws` across targets with capacities `rooms`."""

    def sample_target(state: Column, capacity: Column) -> Column:
        key = xxhash64(lit(seed), "source", size("sizes"), size(state.taken))
        sample = array(sample_hypergeometric(capacity, state.total, state.draws, key))
        return transform(
            sample,
            lambda count: struct(
                (state.total - capacity).alias("total"),
                (state.draws - count).alias("draws"),
                array_append(state.taken, count).alias("taken"),
            ),
        )[0]

    empty_counts = array().cast("ARRAY<BIGINT>").alias("taken")
    initial_state = struct(_array_sum("rooms").alias("total"), "draws", empty_counts)
    return nodes_df.withColumn(
        "taken", aggregate("rooms", initial_state, sample_target).taken
    )


def sample_communication_matrix(
    counts_df: DataFrame, num_sources: int, capacities: Column, seed: int = 0
) -> DataFrame:
    """Sample `quotas` for each `source`: how many of its `count` rows go to each target.

    `capacities` is the array of target sizes and `num_sources` is the row count of `counts_df`.
    The sources are recursively bisected, and each split divides the target capacities between the
    two halves.
    """
    sizes = sort_array(collect_list(struct("source", "count"))).alias("sizes")
    nodes_df = (
        counts_df.agg(sizes).filter(size("sizes") > 0).withColumn("rooms", capacities)
    )
    for level in range(max(num_sources - 1, 0).bit_length()):
        half = ceil(size("sizes") / 2).cast("int")
        left = F.slice("sizes", 1, half)
        right = F.slice("sizes", half + 1, half)
        split_df = nodes_df.withColumns(
            {"source": left[0].source, "draws": _array_sum(left["count"])}
        )
        num_partitions = estimate_num_partitions(
            counts_df.sparkSession, 2**level, per_task=16
        )
        allocated_df = _allocate_draws(split_df, seed).repartition(
            min(num_partitions, 2**level)
        )
        remaining = zip_with(
            "rooms", "taken", lambda capacity, allocated: capacity - allocated
        )
        children = array(
            struct(left.alias("sizes"), col("taken").alias("rooms")),
            struct(right.alias("sizes"), remaining.alias("rooms")),
        )
        nodes_df = allocated_df.select(inline(children)).filter(size("sizes") > 0)
    return nodes_df.select(
        col("sizes")[0].source.alias("source"), col("rooms").alias("quotas")
    )


def _build_routing_table(matrix_df: DataFrame) -> DataFrame:
    """Return cumulative quotas per `_source` as `_ends`, the exclusive end rank of each target."""
    cells_df = matrix_df.select("source", posexplode("quotas").alias("target", "quota"))
    ends = F.sum("quota").over(Window.partitionBy("source").orderBy("target"))
    cumulative_df = cells_df.select(col("source").alias("_source"), ends.alias("end"))
    return cumulative_df.groupBy("_source").agg(
        sort_array(collect_list("end")).alias("_ends")
    )


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, block_rows: int = 50_000
) -> DataFrame:
    """Assign each row a `shard` and a contiguous `slot` within it by a uniform random permutation.

    Shard row counts differ by at most one, with the larger shards first. Each target has at most
    `block_rows` rows. Assignment ignores row values, so nulls and duplicates are treated like any
    other row. All columns are preserved except existing `shard` and `slot` columns. The result is
    deterministic for the same partitions and `seed`. The input is materialized first so that
    retried tasks route rows identically.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    input_df = materialize(df.drop("shard", "slot").select(struct("*").alias("_row")))
    counts_df = materialize(
        input_df.groupBy(spark_partition_id().alias("source")).count()
    )
    num_sources, num_rows = counts_df.agg(
        F.count("*"), coalesce(F.sum("count"), lit(0))
    ).first()

    blocks_per_shard = max(math.ceil(num_rows / num_shards / block_rows), 1)
    num_targets = num_shards * blocks_per_shard

    def get_shard(target: Column) -> Column:
        return floor(target / blocks_per_shard).cast("int")

    def get_first_slot(target: Column) -> Column:
        return (target % blocks_per_shard).cast("bigint") * block_rows

    def get_capacity(target: Column) -> Column:
        shard_size = lit(num_rows // num_shards) + (
            get_shard(target) < num_rows % num_shards
        ).cast("bigint")
        return least(shard_size - get_first_slot(target), lit(block_rows))

    capacities = transform(sequence(lit(0), lit(num_targets - 1)), get_capacity)
    routes_df = materialize(
        _build_routing_table(
            sample_communication_matrix(counts_df, num_sources, capacities, seed)
        )
    )
    if num_sources * num_targets <= _MAX_BROADCAST_CELLS:
        routes_df = broadcast(routes_df)

    row_id = monotonically_increasing_id()
    permuted_df = input_df.withColumn(
        "lot", xxhash64(lit(seed), row_id)
    ).sortWithinPartitions("lot")
    routed_df = permuted_df.select(
        "_row", row_id.alias("_place"), spark_partition_id().alias("_source")
    )
    routed_df = routed_df.join(routes_df, "_source").withColumn("_target", lit(0))
    target = col("_target")
    for bit in reversed(range(num_targets.bit_length())):
        # One binary search step for the first target whose end rank exceeds this row's rank.
        is_past_end = (
            get("_ends", target + (2**bit - 1)) <= col("_place") % _PARTITION_ID_STRIDE
        )
        routed_df = routed_df.withColumn(
            "_target", when(is_past_end, target + 2**bit).otherwise(target)
        )

    shuffle_window = Window.partitionBy(target).orderBy(
        xxhash64("_place", lit(seed)), "_place"
    )
    slot = get_first_slot(target) + row_number().over(shuffle_window) - 1
    sharded_df = routed_df.select(
        "_row", get_shard(target).alias("shard"), slot.alias("slot")
    )
    return sharded_df.select("_row.*", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `shuffle_into_shards` output as Parquet partitioned by shard, each file in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
