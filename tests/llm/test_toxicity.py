"""Tests for toxicity clause rules on handwritten sentences and model accuracy on held-out documents.

The abusive sentences in this module are synthetic test data.
"""

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from skyledger.llm.corpus import read_table
from skyledger.llm.queries import toxicity_scores
from skyledger.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.comparing import assert_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import table


def make_labels_df(spark, rows):
    return table(
        spark,
        "doc_id BIGINT, toxic INT",
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows],
    )


@pytest.mark.parametrize(
    ("text", "score", "pattern"),
    [
        ("You’re an IDIOT!", 0.95, "insulting targeted"),
        ("What an 'idiot'", 0.6, "insulting"),
        ("Thank you. What an idiot.", 0.6, "insulting"),
        ("You are not an idiot.", 0.95 * 0.15, "insulting negated targeted"),
        ("No, you idiot.", 0.95, "insulting targeted"),
        (
            "I do not like what you wrote, you moron",
            0.95 * 0.3,
            "insulting reported targeted",
        ),
        ("I don't want to see you again you moron", 0.95, "insulting targeted"),
        ('She said, "you are a moron".', 0.95 * 0.3, "insulting reported targeted"),
        ("She said so\nyou are a moron", 0.95, "insulting targeted"),
        ("I will kill you", 0.95, "targeted threatening"),
        ("I would never hurt you", 0.95 * 0.15, "negated targeted threatening"),
        ("Kill the process first.", 0.05, "threatening"),
        ("Moron, jerk", 1 - 0.4**2, "insulting"),
        ("An oxymoron takes skill, you know.", 0.0, None),
    ],
)
def test_scores_clauses_rather_than_individual_words(text, score, pattern):
    _, result, empty_text_result = (
        ToxicityModel().assess(pa.array(["you said not", text, ""])).to_pylist()
    )
    assert (result["score"], result["worst_clause"]) == (pytest.approx(score), pattern)
    assert empty_text_result == {"score": 0.0, "n_clauses": 0, "worst_clause": None}


def test_learns_insults_without_overfitting_to_near_duplicates(spark):
    suffixes = "a ek ix on ul".split()
    toxic_texts = [
        f"{generate_text(n, 60)} zorq{suffixes[n % 5]} {generate_text(n + 50, 9)}. Wyxl"
        for n in range(40)
    ]
    toxic_texts += [f"quixotic zorqa bystander wyxl {n}" for n in range(30)]
    rows = list(
        enumerate([*toxic_texts, *(generate_text(n, 400) for n in range(100, 400))])
    )
    labels = [
        *((n, int(n < len(toxic_texts))) for n, _ in rows),
        (None, 1),
        (80, None),
        (3, 1),
    ]
    model = fit_toxicity(
        with_conflicting_columns(documents(spark, [*rows, *make_edge_case_rows()])),
        make_labels_df(spark, labels),
    )

    texts = [
        "ba zorqumi de",
        "a quixotic bystander",
        generate_text(999, 3000),
        "never a zorqa",
    ]
    scores = [row["score"] for row in model.assess(pa.array(texts)).to_pylist()]
    assert [score >= 0.5 for score in scores] == [True, False, False, False]


def test_handles_unlabeled_edge_case_rows_and_detects_trailing_insult(spark):
    rows = [*make_edge_case_rows(), (1, f"{generate_text(1, 200_000)} you moron")]
    docs_df = with_conflicting_columns(documents(spark, rows), "toxicity")
    model = fit_toxicity(docs_df, make_labels_df(spark, []))
    scored_df = score_toxicity(docs_df, model).select(
        "doc_id", "toxicity.score", "count"
    )
    assert_rows(scored_df, [(n, 0.95 if n == 1 else 0.0, "extra") for n, _ in rows])
    assert_rows(
        drop_toxic(docs_df, model).select("doc_id", "text"), make_edge_case_rows()
    )

    empty_df = documents(spark, [])
    assert (
        score_toxicity(
            empty_df, fit_toxicity(empty_df, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labeled_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        labeled_df.filter("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
