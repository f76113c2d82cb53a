"""Tests that each corpus pipeline stage removes exactly the documents it targets."""

import pytest

import corpus_pipeline
from skyledger.llm.corpus import DOCUMENT_COLUMNS
from tests.comparing import rows_of
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import table

BENCHMARK_TEXT = generate_text(5000, 30)


def write_input_tables(spark, data_dir, rows, labels):
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, rows), "leaks", "quality", "toxic", "piece"
        ),
        "labels": table(spark, "doc_id BIGINT, quality INT, toxic INT", labels),
        "benchmark": table(
            spark,
            "item_id BIGINT, text STRING",
            [{"item_id": 1, "text": BENCHMARK_TEXT}],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 60 + 5 * n) for n in range(120)}
    # The toxic and low-quality texts are synthetic test data.
    cases_by_stage = {
        "toxicity": {
            n: f"{generate_text(n, 90)}. You zorqal!" for n in range(200, 220)
        },
        "quality": {
            n: generate_text(n, 90).upper().replace(" ", "!! ") for n in range(300, 330)
        },
        "near_duplicates": {
            400: clean_texts[7],
            401: f"{clean_texts[7]} again",
            402: f"See {clean_texts[90]}",
        },
        "decontamination": {
            500: f"{generate_text(500, 150)} {BENCHMARK_TEXT} {generate_text(501, 150)}"
        },
    }
    texts = clean_texts | {
        n: text for cases in cases_by_stage.values() for n, text in cases.items()
    }
    labels = [
        {"doc_id": n, "quality": int(n // 100 != 3), "toxic": int(n // 100 == 2)}
        for n in texts
        if n % 2
    ]
    data_dir = write_input_tables(spark, tmp_path, texts.items(), labels)

    pieces_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))

    remaining_ids = set(texts)
    for stage, cases in cases_by_stage.items():
        stage_df = spark.read.parquet(str(tmp_path / "stages" / stage))
        remaining_ids -= cases.keys()
        assert tuple(stage_df.columns) == DOCUMENT_COLUMNS
        assert rows_of(stage_df, "doc_id", "text") == [
            (n, texts[n]) for n in sorted(remaining_ids)
        ]
    assert rows_of(pieces_df.filter("piece = 0"), "doc_id") == [
        (n,) for n in clean_texts
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_removes_only_duplicates_from_edge_case_and_empty_input(spark, tmp_path, rows):
    pieces_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, rows, [])
    )
    assert pieces_df.filter("piece = 0").count() == len(set(rows))
