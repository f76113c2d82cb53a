"""Tests for histogram-based top-k selection, using a full sort as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from skyledger.llm.queries import nearest_embeddings
from skyledger.llm.top_k import exact_top_k, quantize
from tests.comparing import assert_rows
from tests.llm.corpora import run_reference_sql, with_conflicting_columns
from tests.samples import table


def vectors(spark, rows, element_type="BIGINT"):
    records = [{"vec_id": vec_id, "vector": vector} for vec_id, vector in rows]
    return table(
        spark, f"vec_id BIGINT, vector ARRAY<{element_type}>", records
    ).repartition(3)


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    ("reach", "bins", "block_size"), [(3, 8, 20), (2**28, 2**13, 100)]
)
def test_handles_ties_duplicates_and_large_scores(spark, reach, bins, block_size):
    matrix = np.random.default_rng(3).integers(-reach, reach, (300, 6))
    matrix[100:200], matrix[0] = matrix[100], 0
    matrix[200:220] = matrix[200]
    matrix[200:220, 0] = range(20)
    rows = [
        *enumerate(matrix.tolist()),
        (110, matrix[110].tolist()),
        (500, [1]),
        (501, []),
    ]
    vectors_df = with_conflicting_columns(vectors(spark, rows), "norm", "score", "rank")
    result_df = exact_top_k(
        vectors_df.filter(col("vec_id") % 10 == 0), vectors_df, 7, bins, block_size
    )
    assert_rows(
        result_df, brute_force_top_k([row for row in rows if row[0] % 10 == 0], rows, 7)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1e30, 1.0]]
    rows = [
        (1, [0.5, -0.001]),
        (2, [-1.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = vectors(spark, rows, "FLOAT").withColumn("vector", quantize("vector"))
    assert_rows(
        exact_top_k(vectors_df, vectors_df, 5), [(1, 1, 2, -33024), (2, 1, 1, -33024)]
    )

    single_df = vectors_df.filter("vec_id = 1")
    empty_df = vectors(spark, [])
    for queries_df, candidates_df in [
        (single_df, single_df),
        (empty_df, single_df),
        (single_df, empty_df),
    ]:
        assert exact_top_k(queries_df, candidates_df, 5).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    result_df = nearest_embeddings(spark, str(data_root / "sf0.1"))
    assert_rows(result_df, run_reference_sql("nearest_embeddings", data_root / "sf0.1"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
