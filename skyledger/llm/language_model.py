"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P[k](w | h) = weight[k, b] * count(h, w) / count(h) + (1 - weight[k, b]) * P[k - 1](w | h')

`h` is the k - 1 tokens before `w`, `b` is the bucket of its count, and P[0] is uniform over the
vocabulary plus one unknown token. The weights are fitted by expectation-maximisation (EM) on tuning
documents whose own counts are excluded from the estimates. The final model includes those counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, log, pmod, when, xxhash64

from skyledger.llm.ngram_counts import (
    KEPT,
    TUNING,
    UNSEEN,
    get_counts_by_token,
    encode_blocks,
    exchange_counts,
    get_token_offsets,
)
from skyledger.llm.workspace import scratch_tables
from skyledger.runtime import materialize

# Contexts are bucketed by the bit length of their count, so bucket 0 holds unseen contexts.
_NUM_CONTEXT_BUCKETS = 64

_SCORES_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,"
    " base_score DOUBLE, score DOUBLE"
)


class _CorpusSize(NamedTuple):
    documents: int
    tokens: int


def _compute_corpus_size(blocks_df: DataFrame, *roles: int) -> _CorpusSize:
    filtered_df = blocks_df.filter(col("role").isin(*roles))
    return _CorpusSize(
        *(
            n or 0
            for n in filtered_df.agg(F.sum(F.size("doc_ids")), F.sum("tokens")).first()
        )
    )


def _iter_ngram_estimates(
    block: pa.Table, answers: pa.Table, order: int, size: _CorpusSize
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per-token n-gram counts, relative frequencies and context buckets for each order."""
    offsets = get_token_offsets(block)
    context_counts = np.full(offsets[-1], size.tokens)
    for n in range(1, order + 1):
        counts = get_counts_by_token(block, answers, n)
        yield counts, counts / np.maximum(context_counts, 1), np.frexp(context_counts)[
            1
        ]
        # A token's context is the n-gram that ends just before it, or the start of a document.
        context_counts = np.roll(counts, 1)
        context_counts[offsets[:-1]] = size.documents


def _count_held_out_events(
    order: int, size: _CorpusSize, block: pa.Table, answers: pa.Table
) -> pa.Table:
    columns = {}
    for level, (_, estimate, bucket) in enumerate(
        _iter_ngram_estimates(block, answers, order, size)
    ):
        columns |= {f"estimate_{level}": estimate, f"bucket_{level}": bucket}
    events = pa.table(columns).group_by(list(columns), use_threads=False)
    return events.aggregate([([], "count_all")]).rename_columns({"count_all": "count"})


def learn_weights(
    events_df: DataFrame,
    order: int,
    uniform_prob: float,
    max_iterations: int = 30,
    tolerance: float = 5e-4,
) -> np.ndarray:
    """Fit mixture weights per order and bucket to maximise the likelihood of held-out events.

    Each event has a `count`, plus `estimate_k` and `bucket_k` for each zero-based order k. EM stops
    when the mean log-likelihood per token improves by less than `tolerance`. Buckets with no events
    keep their initial weight: 1/2, or 0 for bucket 0.
    """
    weights = np.full((order, _NUM_CONTEXT_BUCKETS), 0.5)
    weights[:, 0] = 0
    bucket_cols = [f"bucket_{level}" for level in range(order)]
    prev_log_likelihood = -math.inf
    for _ in range(max_iterations):
        terms = [lit(uniform_prob)]
        for level, bucket_col in enumerate(bucket_cols):
            weight = get(lit(weights[level]), bucket_col)
            terms = [
                *(term * (1 - weight) for term in terms),
                weight * col(f"estimate_{level}"),
            ]
        mixture_prob, count = reduce(lambda acc, term: acc + term, terms), col("count")
        expected_count_exprs = [F.sum(count * term / mixture_prob) for term in terms]
        rows = (
            events_df.groupBy(*bucket_cols)
            .agg(F.sum(count * log(mixture_prob)), *expected_count_exprs)
            .collect()
        )
        if not rows:
            break
        stats = np.array(rows, float)
        expected_counts = stats[:, order + 1 :]
        cumulative_counts = expected_counts.cumsum(axis=1)
        for level in range(order):
            sum_by_bucket = partial(
                np.bincount, stats[:, level].astype(int), minlength=_NUM_CONTEXT_BUCKETS
            )
            level_counts = sum_by_bucket(expected_counts[:, level + 1])
            totals = sum_by_bucket(cumulative_counts[:, level + 1])
            weights[level] = (level_counts + 0.5) / (totals + 1)
        weights[:, 0] = 0
        log_likelihood = stats[:, order].sum() / expected_counts.sum()
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        prev_log_likelihood = log_likelihood
    return weights


def _score(
    weights: np.ndarray,
    size: _CorpusSize,
    types: int,
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    offsets = get_token_offsets(block)
    sum_by_document = partial(np.add.reduceat, indices=offsets[:-1])
    estimates = list(_iter_ngram_estimates(block, answers, len(weights), size))
    mixture_probs = 1 / (types + 1)
    unigram_counts = estimates[0][0]
    for bucket_weights, (_, estimate, bucket) in zip(weights, estimates):
        mixture_probs = mixture_probs + bucket_weights[bucket] * (
            estimate - mixture_probs
        )
    baseline_probs = (unigram_counts + 0.5) / (size.tokens + 0.5 * (types + 1))
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "held_out": np.full(len(offsets) - 1, block["role"][0].as_py() == UNSEEN),
            "n_tokens": np.diff(offsets),
            "n_known": sum_by_document(unigram_counts > 0, dtype=np.int64),
            "train_tokens": np.full(len(offsets) - 1, size.tokens),
            "base_score": sum_by_document(np.log10(baseline_probs)),
            "score": sum_by_document(np.log10(mixture_probs)),
        }
    )


def score_by_deleted_interpolation(
    docs_df: DataFrame,
    held_out: Column,
    order: int = 3,
    tuning_share: float = 0.05,
    block_bytes: int = 6 * 1024**2,
    bucket_tokens: int = 1_000_000,
) -> DataFrame:
    """Train on the rows of `docs_df` where `held_out` is false or null, then score every row.

    Tokens are the words from `split_words` plus an end marker. Returns `doc_id`, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability
    under a unigram model with add-0.5 smoothing), `score` (log10 probability under the interpolated
    model) and `perplexity`.

    Null or empty text yields only the end marker. Duplicate rows are each counted and scored, and
    other columns are ignored. With no training rows, every score is 0. A `tuning_share` fraction of
    the training rows is selected by text hash, so all duplicates of a tuning text are excluded from
    the counts together during tuning.
    """
    is_tuning = pmod(xxhash64("text"), lit(10_000)) < tuning_share * 10_000
    role = when(held_out, UNSEEN).when(is_tuning, TUNING).otherwise(KEPT).alias("role")
    texts_df = docs_df.select(col("doc_id").cast("bigint"), "text", role)
    with scratch_tables(docs_df.sparkSession, "language-model") as store:
        blocks_df = store(encode_blocks(texts_df, block_bytes))
        retained_size = _compute_corpus_size(blocks_df, KEPT)
        train_size = _compute_corpus_size(blocks_df, KEPT, TUNING)
        num_buckets = (
            train_size.tokens + _compute_corpus_size(blocks_df, UNSEEN).tokens
        ) // bucket_tokens + 1
        responses_by_order = [
            store(exchange_counts(blocks_df, n, num_buckets))
            for n in range(1, order + 1)
        ]
        responses_df = reduce(DataFrame.unionByName, responses_by_order)
        excludes_tuning = col("deleted")
        vocab_sizes_df = (
            responses_by_order[0].groupBy("bucket").agg(F.max("types").alias("types"))
        )
        vocab_size = vocab_sizes_df.agg(F.sum("types")).first()[0] or 0

        event_fields = "".join(
            f"estimate_{k} DOUBLE, bucket_{k} INT, " for k in range(order)
        )
        events_df = (
            blocks_df.filter(col("role") == TUNING)
            .groupBy("block")
            .cogroup(responses_df.filter(excludes_tuning).groupBy("block"))
            .applyInArrow(
                partial(_count_held_out_events, order, retained_size),
                f"{event_fields}count BIGINT",
            )
        )
        weights = learn_weights(store(events_df), order, 1 / (vocab_size + 1))

        cogrouped = blocks_df.groupBy("block").cogroup(
            responses_df.filter(~excludes_tuning).groupBy("block")
        )
        scores_df = cogrouped.applyInArrow(
            partial(_score, weights, train_size, vocab_size), _SCORES_SCHEMA
        )
        perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
        return materialize(scores_df.withColumn("perplexity", perplexity))
