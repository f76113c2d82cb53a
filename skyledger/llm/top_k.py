"""Exact top-k search by inner product, using distributed histogram selection.

The full score matrix is never stored or shuffled. In each pass, every task scores its vectors
against a block of queries and builds a histogram per query. The merged histograms identify the bin
containing each query's kth score, and the next pass subdivides that bin until it covers a single
value. A final pass keeps the scores above that value and fills the remaining ranks with ties, in
ascending id order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from skyledger.runtime import materialize

_TILE_CELLS = 1_000_000

# With norms below this limit, inner products and their pairwise differences fit in 64 bits.
_MAX_NORM = 2.0**30


class _SearchState(NamedTuple):
    """Query `i` needs all scores above `high[i]` and the top `needed[i]` in `[low[i], high[i]]`."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    needed: np.ndarray


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to `floor(scale * x)`, or null if non-finite or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _MAX_NORM, floor(scaled))

    return transform(embedding, quantize_component)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("ARRAY<BIGINT>")
    )
    with_norm = typed.withColumn("norm", sqrt(squared_norm))
    return with_norm.filter(col("vec_id").isNotNull() & (col("norm") < _MAX_NORM))


def _to_padded_matrix(vectors: pa.Array, width: int, dtype: type) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding each to `width` components."""
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    rows = offsets_to_parent_indices(offsets)
    columns = np.arange(len(rows)) - offsets[rows]
    matrix = np.zeros((len(vectors), width), dtype)
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _iter_candidate_scores(
    search: _SearchState, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, vector ids and scores for pairs at or above the query's lower bound."""
    step = max(_TILE_CELLS // max(search.vectors.shape), 1)
    for tile in (
        batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
    ):
        ids = tile["vec_id"].to_numpy()
        matrix = _to_padded_matrix(
            tile["vector"], search.vectors.shape[1], search.vectors.dtype
        )
        scores = (search.vectors @ matrix.T).astype(np.int64, copy=False)
        is_candidate = (scores >= search.low[:, None]) & (search.ids[:, None] != ids)
        query_idx, vector_idx = np.nonzero(is_candidate)
        yield query_idx, ids[vector_idx], scores[is_candidate]


def _compute_histograms(
    bins: int, search: _SearchState, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's scores by query and bin. Bin 0 holds the highest scores."""
    bin_widths = (search.high - search.low) // bins + 1
    counts = np.zeros((len(bin_widths), bins), np.int64)
    for query_idx, _, scores in _iter_candidate_scores(search, batches):
        deltas = search.high[query_idx] - scores
        flat_idx = (query_idx * bins + deltas // bin_widths[query_idx])[deltas >= 0]
        counts += np.bincount(flat_idx, minlength=counts.size).reshape(counts.shape)
    # A bin cannot contain the kth score if this partition alone has enough higher scores.
    is_candidate = (counts > 0) & (
        counts.cumsum(axis=1) - counts < search.needed[:, None]
    )
    query_idx, bin_idx = np.nonzero(is_candidate)
    yield pa.record_batch(
        {"query": query_idx, "bin": bin_idx, "count": counts[is_candidate]}
    )


def _winners(
    k: int, search: _SearchState, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top `k` candidates per query, breaking ties by smallest vector id."""
    top_k = np.empty((3, 0), np.int64)
    for candidates in _iter_candidate_scores(search, batches):
        top_k = np.concatenate([top_k, candidates], axis=1)
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        top_k = top_k[
            :, np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) < k
        ]
    columns = dict(zip(("query", "vec_id", "score"), top_k))
    yield pa.record_batch({"query_id": search.ids[top_k[0]], **columns})


def _scan(
    vectors: DataFrame, search: _SearchState, func: Callable, schema: str
) -> DataFrame:
    broadcast = vectors.sparkSession.sparkContext.broadcast(tuple(search))
    return vectors.mapInArrow(
        lambda batches: func(_SearchState(*broadcast.value), batches), schema
    )


def _narrow_score_bounds(
    vectors: DataFrame, search: _SearchState, bins: int
) -> _SearchState:
    """Narrow each query's range to the bin containing its kth score.

    Queries with fewer than k scores use the bin containing their lowest score.
    """
    schema = "query BIGINT, bin BIGINT, count BIGINT"
    partial_counts = _scan(vectors, search, partial(_compute_histograms, bins), schema)
    histogram = partial_counts.groupBy("query", "bin").agg(
        F.sum("count").alias("count")
    )
    sorted_bins = histogram.toArrow().sort_by(
        [("query", "ascending"), ("bin", "ascending")]
    )
    query_idx, bin_idx, counts = (column.to_numpy() for column in sorted_bins.columns)

    prefix_sums = np.cumsum(counts) - counts
    higher_counts = prefix_sums - prefix_sums[np.searchsorted(query_idx, query_idx)]
    in_top_k = higher_counts < search.needed[query_idx]
    selected_bins, accepted_counts = np.zeros((2, len(search.ids)), np.int64)
    np.maximum.at(selected_bins, query_idx[in_top_k], bin_idx[in_top_k])
    np.maximum.at(accepted_counts, query_idx[in_top_k], higher_counts[in_top_k])

    bin_widths = (search.high - search.low) // bins + 1
    high = search.high - selected_bins * bin_widths
    low = np.maximum(search.low, high - bin_widths + 1)
    return search._replace(low=low, high=high, needed=search.needed - accepted_counts)


def _search_block(
    vectors: DataFrame, block: pa.Table, width: int, max_norm: float, k: int, bins: int
) -> DataFrame:
    # Scores are bounded by the Cauchy-Schwarz inequality; doubles are exact below 2^53.
    bound = (block["norm"].to_numpy() * max_norm * (1 + 1e-6)).astype(np.int64) + 1
    dtype = np.float64 if bound.max(initial=0) < 2**53 else np.int64
    matrix = _to_padded_matrix(block["vector"].combine_chunks(), width, dtype)
    search = _SearchState(
        block["vec_id"].to_numpy(), matrix, -bound, bound, np.full(len(block), k)
    )
    while (search.low < search.high).any():
        search = _narrow_score_bounds(vectors, search, bins)

    schema = "query_id BIGINT, query BIGINT, vec_id BIGINT, score BIGINT"
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    ranked = _scan(vectors, search, partial(_winners, k), schema).withColumn(
        "rank", rank
    )
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    bins: int = 512,
    block_size: int = 2048,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` inner products.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. A query is never
    matched to rows with its own id, and returns all other rows if there are fewer than `k`. Ties
    are broken by smallest id. Neither input is deduplicated. Shorter vectors are zero-padded. Rows
    are excluded if their id, vector or any component is null, or if their norm is at least 2^30.

    Queries are broadcast in blocks of about `block_size`, and at most `bins` counts per query in
    the block are collected to the driver at once.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1, and bins at least 2")
    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(
        _filter_valid_vectors(queries).withColumn("row", monotonically_increasing_id())
    )
    width, max_norm = (
        n or 0 for n in vectors.agg(F.max(size("vector")), F.max("norm")).first()
    )
    num_blocks = queries.count() // block_size + 1
    results = []
    for block_idx in range(num_blocks):
        block = queries.filter(
            pmod(xxhash64("row"), lit(num_blocks)) == block_idx
        ).toArrow()
        results.append(
            materialize(_search_block(vectors, block, width, max_norm, k, bins))
        )
    return reduce(DataFrame.unionByName, results)
