"""Test the distributed language model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from skyledger.llm import language_model
from skyledger.llm.language_model import learn_weights, score_by_deleted_interpolation
from skyledger.llm.queries import language_model_scores
from tests.comparing import assert_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)


def generate_markov_text(seed):
    """Generate synthetic text in which each word is usually determined by the previous two."""
    rng = random.Random(seed)
    word_ids = [seed % 9, seed % 7]
    for _ in range(60):
        word_ids.append(
            rng.randrange(9) if rng.random() < 0.2 else sum(word_ids[-2:]) % 9
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def extract_trigrams(text):
    tokens = [None, None, *split_words(text), " "]
    return [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]


def compute_reference_scores(rows, is_held_out, weights):
    ngram_counts = Counter()
    context_counts = Counter()
    for trigram in (
        t for n, text in rows if not is_held_out(n) for t in extract_trigrams(text)
    ):
        ngram_counts.update(trigram[start:] for start in range(3))
        context_counts.update(trigram[start:-1] for start in range(3))
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(trigram):
        interpolated = 1 / (vocab_size + 1)
        for level in range(3):
            context_count = context_counts[trigram[2 - level : -1]]
            weight = weights[level, context_count.bit_length()]
            interpolated = (
                weight * ngram_counts[trigram[2 - level :]] / max(context_count, 1)
                + (1 - weight) * interpolated
            )
        return interpolated

    vocabulary = [ngram[0] for ngram in ngram_counts if len(ngram) == 1] + [
        "never seen"
    ]
    for context in [(None, None), ("w1", "w2"), ("never seen", "w2")]:
        assert math.isclose(
            sum(probability((*context, word)) for word in vocabulary), 1
        )
    for doc_id, text in rows:
        trigrams = extract_trigrams(text)
        counts = [ngram_counts[trigram[2:]] for trigram in trigrams]
        base_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (vocab_size + 1)))
            for count in counts
        )
        score = sum(math.log10(probability(trigram)) for trigram in trigrams)
        yield doc_id, is_held_out(doc_id), len(trigrams), sum(
            map(bool, counts)
        ), total_tokens, base_score, score


def test_scores_match_reference_model_across_blocks_and_buckets(spark, monkeypatch):
    learned_weights = []

    def capture_weights(*args):
        learned_weights.append(learn_weights(*args))
        return learned_weights[0]

    monkeypatch.setattr(language_model, "learn_weights", capture_weights)
    rows = [*((n, generate_markov_text(n)) for n in range(400)), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(documents(spark, rows), "role", "block", "score")
    scores_df = score_by_deleted_interpolation(
        docs_df,
        col("doc_id") % 4 == 1,
        tuning_share=0.2,
        block_bytes=4000,
        bucket_tokens=20_000,
    )
    expected = compute_reference_scores(
        rows, lambda n: n is not None and n % 4 == 1, learned_weights[0]
    )
    assert_rows(scores_df.drop("perplexity"), expected)
    held_out_perplexity = (
        scores_df.filter("held_out AND doc_id < 400").agg(avg("perplexity")).first()[0]
    )
    assert held_out_perplexity < 3.2


def test_expectation_maximization_recovers_bucket_weights(spark):
    # With weight w, the predicted word in a ten-word vocabulary has probability w + (1 - w) / 10.
    rows = [(1.0, 3, 2800), (0.0, 3, 7200), (1.0, 9, 9100), (0.0, 9, 900), (0.0, 0, 50)]
    events_df = spark.createDataFrame(
        rows, "estimate_0 DOUBLE, bucket_0 INT, count BIGINT"
    ).cache()
    weights = learn_weights(events_df, 1, 0.1, tolerance=1e-7)
    np.testing.assert_allclose(weights[0, [0, 3, 5, 9]], [0, 0.2, 0.5, 0.9], atol=2e-3)


def test_handles_empty_training_set(spark):
    scores_df = score_by_deleted_interpolation(
        documents(spark, [(1, "a b")]), lit(True), order=2
    )
    assert_rows(scores_df, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert (
        score_by_deleted_interpolation(documents(spark, []), lit(False), 1).collect()
        == []
    )


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    scores_df = language_model_scores(spark, str(data_root / "sf0.01"))
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    folds = [zlib.crc32(str(doc["doc_id"]).encode()) % 5 for doc in docs]
    expected = [
        (doc["doc_id"], fold == 1, len(split_words(doc["text"])) + 1)
        for doc, fold in zip(docs, folds)
    ]
    assert_rows(scores_df.select("doc_id", "held_out", "n_tokens"), expected)
    model_score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > base_score
