"""Helpers for reading corpus tables and for splitting and sampling training documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from skyledger.sources.datasets import dataset_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `embeddings` or `pages` from `data_dir`."""
    return spark.read.parquet(dataset_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    The result is false for a null id.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labels(labels_df: DataFrame, label_col: str, max_examples: int) -> DataFrame:
    """Return `doc_id` and a binary `label` for up to `max_examples` documents, sampled by hash.

    Rows with a null id or label are dropped. Conflicting labels resolve to 1.
    """
    binary_df = labels_df.select(
        "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
    )
    deduplicated_df = (
        binary_df.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    return deduplicated_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
