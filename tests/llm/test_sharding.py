"""Tests that shard sizes are exact and samples follow the hypergeometric distribution."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm.queries import document_shards
from skyledger.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.comparing import assert_rows, get_physical_plan, rows_of
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns


def draws(spark, num_samples, *distribution_params):
    sample_col = sample_hypergeometric(
        *(lit(n).cast("bigint") for n in distribution_params), col("id")
    )
    return np.array(spark.range(num_samples).select(sample_col).collect()).ravel()


def expected_shard_positions(num_rows, num_shards):
    return [(n % num_shards, n // num_shards) for n in range(num_rows)]


def test_hypergeometric_samples_match_expected_frequencies(spark):
    observed = Counter(draws(spark, 40_000, 7, 20, 16).tolist())
    pmf = {
        k: math.comb(7, k) * math.comb(13, 16 - k) / math.comb(20, 16)
        for k in range(3, 8)
    }
    assert observed.keys() == pmf.keys()
    assert (
        sum((observed[k] - 40_000 * p) ** 2 / (40_000 * p) for k, p in pmf.items())
        < 18.5
    )


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    samples = draws(spark, 1000, 10**9, 10**12, 10**7)
    assert abs(samples.mean() - 10_000) < 12 and 90 < samples.std() < 110


def test_communication_matrix_matches_row_and_column_totals(spark):
    source_sizes = {0: 50, 2: 1, 3: 400, 7: 49, 8: 100}
    counts_df = spark.createDataFrame(
        list(source_sizes.items()), "source INT, count BIGINT"
    )
    target_sizes = lit([300, 0, 299, 1]).cast("ARRAY<BIGINT>")
    matrix = dict(
        sample_communication_matrix(
            counts_df, len(source_sizes), target_sizes
        ).collect()
    )
    assert {source: sum(quotas) for source, quotas in matrix.items()} == source_sizes
    assert np.sum(list(matrix.values()), axis=0).tolist() == [300, 0, 299, 1]


def test_shard_positions_are_exact_reproducible_and_independent_of_input_order(spark):
    df = spark.range(0, 20_003, numPartitions=5)
    first_run, same_seed_run, other_seed_run = (
        rows_of(shuffle_into_shards(df, 7, seed, block_rows=1000)) for seed in (1, 1, 2)
    )
    assert first_run == same_seed_run != other_seed_run
    assert sorted(row[1:] for row in first_run) == sorted(
        expected_shard_positions(20_003, 7)
    )

    input_position, shard, slot = np.array(first_run).T
    for output_bucket in (shard, slot % 1000 * 7 // 1000, slot // 409):
        observed = np.histogram2d(input_position, output_bucket, (20, 7))[0]
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        assert 65 < ((observed - expected) ** 2 / expected).sum() < 175


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_shards_edge_case_rows_and_preserves_columns(spark, rows):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "_row", "_target", "_source"
    )
    sharded_df = shuffle_into_shards(docs_df.withColumn("shard", lit("old")), 24)
    assert_rows(sharded_df.drop("shard", "slot"), docs_df.collect())
    assert_rows(
        sharded_df.select("shard", "slot"), expected_shard_positions(len(rows), 24)
    )


def test_query_shards_sample_corpus_with_one_hash_exchange(spark, data_root, tmp_path):
    result_df = document_shards(spark, str(data_root / "sf0.01"))
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))

    write_shards(result_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    encoded_texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = [
        (n, len(text) + 8, zlib.crc32(text), "rows", None)
        for n, text in encoded_texts.items()
    ]
    assert_rows(stored_df.drop("shard", "slot"), expected)
    assert_rows(
        stored_df.select("shard", "slot"), expected_shard_positions(len(docs), 24)
    )
