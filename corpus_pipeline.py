"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory with the `labels` and
`benchmark` tables. All but the last return the filtered documents with exactly the `documents`
schema. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.corpus import DOCUMENT_COLUMNS, read_table
from skyledger.llm.decontamination import decontaminate
from skyledger.llm.jaccard_join import drop_near_duplicates
from skyledger.llm.quality import co_train, drop_low_quality
from skyledger.llm.queries import build_packing_plan
from skyledger.llm.toxicity import drop_toxic, fit_toxicity
from skyledger.runtime import new_work_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxic clauses score 0.5 or higher. Empty documents are kept."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. If there are no labels, all documents are kept."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_low_quality(docs, co_train(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each group's lowest id."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), width=5, similarity=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's 5-word shingles."""
    return decontaminate(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Run all stages in order, writing each output as Parquet to a subdirectory of `path`."""
    path = path or new_work_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
