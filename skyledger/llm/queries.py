"""Predefined queries over a data directory's corpus tables, each returning a compact summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha1,
    size,
)

from skyledger.llm.corpus import in_fold, read_table, get_tokenizer_path
from skyledger.llm.decontamination import mark_contamination
from skyledger.llm.jaccard_join import find_jaccard_components
from skyledger.llm.language_model import score_by_deleted_interpolation
from skyledger.llm.packing import split_into_pieces, pack_pieces
from skyledger.llm.quality import co_train, score_quality
from skyledger.llm.sharding import shuffle_into_shards
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.token_ids import encode_texts
from skyledger.llm.top_k import exact_top_k, quantize
from skyledger.llm.toxicity import fit_toxicity, score_toxicity
from skyledger.llm.web_archive import archive_pages, restore_pages
from skyledger.runtime import new_work_path

CONTEXT_TOKENS = 2048


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs_df = read_table(spark, data_dir, "documents")
    return docs_df.select("doc_id", coalesce("text", lit("")).alias("text"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~in_fold(0))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return count_tokens(_read_texts(spark, data_dir), tokenizer_path).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def build_packing_plan(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's training sequence, offset and token id checksum."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces_df = split_into_pieces(
        encode_texts(docs_df.select("doc_id", "text"), tokenizer_path, end_id=0)
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(_read_texts(spark, data_dir), tokenizer_dir)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and highest-containment item."""
    marked_df = mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    max_containment = array_max("leaks.containment")
    best_match = get(
        F.filter("leaks", lambda leak: leak.containment == max_containment), 0
    )
    return marked_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        best_match.item_id.alias("item_id"),
        coalesce(max_containment, lit(0.0)).alias("containment"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into row-balanced shards."""
    return shuffle_into_shards(_read_texts(spark, data_dir), num_shards).select(
        "doc_id",
        (octet_length("text").cast("bigint") + 8).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 80% of the corpus."""
    return score_by_deleted_interpolation(
        _read_texts(spark, data_dir), held_out=in_fold(1)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels for evaluation."""
    docs_df = _read_texts(spark, data_dir)
    return score_toxicity(
        docs_df, fit_toxicity(docs_df, _read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.n_clauses",
        "toxicity.worst_clause",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 over four-word shingles."""
    return find_jaccard_components(
        _read_texts(spark, data_dir), width=4, similarity=0.85
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select("vec_id", quantize("embedding").alias("vector"))
    return exact_top_k(vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels for evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    return score_quality(
        docs_df, co_train(docs_df, _read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "quality.score",
        (col("quality.score") >= 0.5).cast("int").alias("predicted"),
        "quality.text_score",
        "quality.metadata_score",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Archive the pages to a new directory, read them back and summarize each page's record."""
    path = path or new_work_path(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), path)
    payload_size = length("payload").cast("bigint")
    pages_df = restore_pages(
        spark, path, payload_bytes=payload_size, payload_digest=sha1("payload")
    )
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
