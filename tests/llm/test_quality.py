"""Tests for the co-trained quality classifier, evaluated on held-out documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import avg

from skyledger.llm.corpus import read_table
from skyledger.llm.quality import (
    co_train,
    drop_low_quality,
    fit_logistic,
    score_quality,
)
from skyledger.llm.quality_features import extract_text_features
from skyledger.llm.queries import quality_scores
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import table


def make_labels_df(spark, rows):
    records = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in rows]
    return table(spark, "doc_id BIGINT, quality INT", records)


def test_text_features_are_independent_of_batching():
    texts = [
        "a a b a a b a a",
        "",
        "a",
        "A b! 12 %",
        "a a b a a b",
        generate_text(1, 50),
    ]
    unbatched_features = np.concatenate(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    np.testing.assert_array_equal(
        extract_text_features(pa.array(texts)), unbatched_features
    )
    np.testing.assert_allclose(
        unbatched_features[0, -5:-1] ** 2, [3 / 8, 6 / 8, 4 / 8, 2 / 8]
    )


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(20_000, 2))
    labels = rng.logistic(size=20_000) < features @ [2.0, -1.0] + 0.5
    model = fit_logistic(features, labels.astype(int), ridge=0.01)
    np.testing.assert_allclose([*model.weights, model.bias], [2, -1, 0.5], atol=0.08)


def test_text_view_learns_unlabeled_low_quality_pattern_from_metadata_view(spark):
    def make_row(n):
        text, is_low_quality = generate_text(n, 80), n % 2
        if is_low_quality:
            text = text.upper() if n < 1200 else text.replace(" ", " ### ")
        return {
            "doc_id": n,
            "text": text,
            "source": "farm" if is_low_quality else "press",
            "lang": f"l{is_low_quality}",
        }

    docs_df = table(spark, DOCUMENTS_SCHEMA, map(make_row, range(1600)))
    labels_df = make_labels_df(spark, [(n, 1 - n % 2) for n in range(1200)])
    baseline_model, co_trained_model = (
        co_train(docs_df, labels_df, rounds=rounds) for rounds in (0, 2)
    )

    def get_mean_text_score(model):
        unlabeled_df = score_quality(
            docs_df.where("doc_id >= 1200 AND source = 'farm'"), model
        )
        return unlabeled_df.agg(avg("quality.text_score")).first()[0]

    assert (
        get_mean_text_score(baseline_model) > 0.5
        and get_mean_text_score(co_trained_model) < 0.05
    )
    assert (
        co_trained_model.received["text"] == 120
        and co_trained_model.received["metadata"] > 0
    )


def test_handles_edge_case_rows_and_missing_labels(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "quality", "metadata"
    )
    scored_df = score_quality(
        docs_df, co_train(docs_df, make_labels_df(spark, [(None, 0), (9005, None)]))
    )
    expected = [(doc_id, 0.5, "extra") for doc_id, _ in make_edge_case_rows()]
    assert_rows(scored_df.select("doc_id", "quality.score", "row"), expected)

    accept_all_model = co_train(
        docs_df,
        make_labels_df(spark, [(9007, 1), (9007, 0), (9005, 1), (9001, 1)]),
        rounds=1,
    )
    assert_rows(drop_low_quality(docs_df, accept_all_model), docs_df.collect())

    empty_df = documents(spark, [])
    assert (
        score_quality(
            empty_df, co_train(empty_df, make_labels_df(spark, [(1, 1)]), rounds=1)
        ).collect()
        == []
    )


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labeled_df = quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out_pdf = labeled_df.where("held_out").toPandas()
    positive_rates = held_out_pdf.groupby("quality").predicted.mean()
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.05
    assert ((held_out_pdf.score - held_out_pdf.quality) ** 2).mean() < 0.01
