"""Compute corpus-wide n-gram counts for every token without shuffling one row per token.

The corpus is stored as blocks of encoded documents. Each block sends its distinct n-grams and their
local counts to buckets partitioned by hash range. Each bucket sums the counts and returns the
totals to the requesting blocks (Brants et al., 2007). Each message is one row of packed arrays.
Local aggregation means a block sends even the most frequent n-gram only once, which avoids skew
across buckets. No count table is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from skyledger.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    offsets_to_parent_indices,
    slice_by_bytes,
    to_binary,
    to_lists,
)
from skyledger.llm.words import hash_strings, split_words, hash_windows

# Document roles: always counted, counted only after the weights are tuned, or never counted.
KEPT, TUNING, UNSEEN = range(3)

# Words are never empty and never contain spaces, so these markers cannot collide with a word.
_BOUNDARY_MARKERS = pa.array(["", " "])
_BEGIN, _END = range(2)

_BLOCK_SCHEMA = "role INT, tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths BINARY, words BINARY, codes BINARY"
_REQUEST_SCHEMA = "block BIGINT, role INT, bucket BIGINT, grams BINARY, counts BINARY"
_RESPONSE_SCHEMA = "block BIGINT, bucket BIGINT, deleted BOOLEAN, types BIGINT, counts BINARY, large BINARY"

# Responses use one byte per count. Counts at or above this value are stored in full in `large`.
_COUNT_OVERFLOW = 255


def _encode(role: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"].fill_null(""))
    codes = np.insert(
        words.codes + len(_BOUNDARY_MARKERS), words.bounds[1:], _END
    ).astype(np.int32)
    vocab_hashes = np.concatenate(
        [hash_strings(_BOUNDARY_MARKERS), hash_strings(words.vocabulary)]
    )
    return pa.record_batch(
        {
            "role": pa.array([role], pa.int32()),
            "tokens": [len(codes)],
            "doc_ids": to_lists(docs["doc_id"], np.array([0, len(docs)])),
            "lengths": [(np.diff(words.bounds) + 1).tobytes()],
            "words": [vocab_hashes.tobytes()],
            "codes": [codes.tobytes()],
        }
    )


def encode_blocks(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    """Encode documents (`doc_id`, `text`, `role`) into blocks that each have a single role.

    Block ids are nondeterministic, so materialize the result to keep them stable.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for role in batch["role"].unique().to_pylist():
                role_batch = batch.filter(pc.equal(batch["role"], role))
                for rows in slice_by_bytes(role_batch["text"], block_bytes):
                    yield _encode(role, role_batch[rows])

    return docs_df.mapInArrow(encode_batches, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )


def get_token_offsets(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the document offsets into a block's token array."""
    return lengths_to_offsets(from_binary(block["lengths"], np.int64)[0])


def _hash_ngrams(block: pa.Table | pa.RecordBatch, order: int) -> np.ndarray:
    """Hash the n-gram ending at each token, left-padding documents with begin markers."""
    vocab_hashes, _ = from_binary(block["words"], np.uint64)
    codes, _ = from_binary(block["codes"], np.int32)
    starts = np.arange(len(codes)) + offsets_to_parent_indices(
        get_token_offsets(block)
    ) * (order - 1)
    padded = np.full(starts[-1] + order, vocab_hashes[_BEGIN])
    padded[starts + (order - 1)] = vocab_hashes[codes]
    return hash_windows(padded, order)[starts]


def _build_count_requests(
    order: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lower_bounds = np.arange(buckets, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // buckets
    )
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        ngrams, counts = np.unique(_hash_ngrams(block, order), return_counts=True)
        offsets = np.append(np.searchsorted(ngrams, lower_bounds), len(ngrams))
        nonempty_buckets = np.flatnonzero(np.diff(offsets))
        offsets = np.unique(offsets)
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(nonempty_buckets)),
                "role": pa.repeat(block["role"][0], len(nonempty_buckets)),
                "bucket": nonempty_buckets,
                "grams": to_binary(ngrams, offsets),
                "counts": to_binary(counts.astype(np.int32), offsets),
            }
        )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    ngrams, offsets = from_binary(requests["grams"], np.uint64)
    counts = from_binary(requests["counts"], np.int32)[0]
    roles = requests["role"].to_numpy()
    ngram_ids = pa.array(ngrams).dictionary_encode().indices.to_numpy()

    def aggregate_counts(include_mask: np.ndarray, excludes_tuning: bool) -> pa.Table:
        totals = np.bincount(
            ngram_ids, counts * np.repeat(include_mask, np.diff(offsets))
        ).astype(np.int64)
        requested_totals = totals[ngram_ids]
        overflow_indices = np.flatnonzero(requested_totals >= _COUNT_OVERFLOW)
        return pa.table(
            {
                "block": requests["block"],
                "bucket": requests["bucket"],
                "deleted": np.full(len(roles), excludes_tuning),
                "types": np.full(len(roles), np.count_nonzero(totals)),
                "counts": to_binary(
                    np.minimum(requested_totals, _COUNT_OVERFLOW).astype(np.uint8),
                    offsets,
                ),
                "large": to_binary(
                    requested_totals[overflow_indices],
                    np.searchsorted(overflow_indices, offsets),
                ),
            }
        )

    tuning_responses = aggregate_counts(roles == KEPT, True).filter(roles == TUNING)
    return pa.concat_tables(
        [aggregate_counts(roles != UNSEEN, False), tuning_responses]
    )


def exchange_counts(blocks_df: DataFrame, order: int, buckets: int) -> DataFrame:
    """Return corpus-wide counts for n-grams of the given `order`, per block and bucket.

    Counts cover `KEPT` and `TUNING` documents. Tuning blocks get a second response, flagged
    `deleted`, that covers only `KEPT` documents. `types` is the number of distinct n-grams counted
    in the bucket.
    """
    requests_df = blocks_df.drop("doc_ids").mapInArrow(
        partial(_build_count_requests, order, buckets), _REQUEST_SCHEMA
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _build_count_responses, _RESPONSE_SCHEMA
    )
    return responses_df.withColumn("order", lit(order))


def get_counts_by_token(block: pa.Table, responses: pa.Table, order: int) -> np.ndarray:
    """Decode a block's `responses` into the count of the n-gram ending at each token."""
    order_responses = responses.filter(pc.equal(responses["order"], order)).sort_by(
        "bucket"
    )
    _, ngram_ids = np.unique(_hash_ngrams(block, order), return_inverse=True)
    counts = from_binary(order_responses["counts"], np.uint8)[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW] = from_binary(order_responses["large"], np.int64)[
        0
    ]
    return counts[ngram_ids]
