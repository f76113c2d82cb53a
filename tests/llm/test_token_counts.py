"""Tests for the compiled transducer and prefix scan, using `tokenizers` as the reference."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from skyledger.llm.bpe_transducer import CountingTransducer
from skyledger.llm.corpus import get_tokenizer_path
from skyledger.llm.queries import document_token_counts
from skyledger.llm.token_counts import (
    StateMaps,
    count_tokens_per_text,
    count_tokens,
    prefix_scan,
    build_state_maps,
)
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_PATH = get_tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
TRANSDUCER = CountingTransducer(Path(TOKENIZER_PATH).read_text("utf-8"))

FRAGMENTS = [*"' s t r e v l m d a 1 ² ! . İ Σ 漢 🙂 ́ ̸ ᄀ ᅡ".split(), " ", "\n"]
FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'RE",
    "ing",
    "\x85",
    "\x1c",
]


def expected(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(
            strategies.sampled_from(FRAGMENTS) | strategies.characters(codec="utf-8")
        ).map("".join),
        min_size=1,
    ),
    strategies.sampled_from([1, 2, 5, 64]),
)
def test_counts_match_reference_regardless_of_chunk_boundaries(texts, chunk_length):
    assert count_tokens_per_text(TRANSDUCER, texts, chunk_length).tolist() == list(
        map(expected, texts)
    )


def test_non_synchronizing_text_requires_multi_entry_state_maps():
    text = "b" + "a" * 999
    chunks = np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(-1, 25)
    assert build_state_maps(TRANSDUCER, chunks).leads_to.shape[1] > 1
    assert count_tokens_per_text(TRANSDUCER, [text], 25).tolist() == [expected(text)]


def test_prefix_scan_matches_sequential_composition():
    state_maps = StateMaps(*np.random.default_rng(1).integers(0, 4, (2, 37, 4)))
    state, cumulative_counts = 0, [0]
    for next_states, emitted in zip(*state_maps):
        cumulative_counts.append(cumulative_counts[-1] + emitted[state])
        state = next_states[state]
    assert prefix_scan(state_maps).emitted[:, 0].tolist() == cumulative_counts[1:]


def test_counts_are_correct_when_transition_table_is_full():
    small_transducer = CountingTransducer(
        Path(TOKENIZER_PATH).read_text("utf-8"), table_bits=6
    )
    for text in (generate_text(seed, 300) for seed in range(3)):
        assert count_tokens_per_text(small_transducer, [text], 32).tolist() == [
            expected(text)
        ]


def test_counts_edge_case_rows_and_preserves_columns(spark):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows()), "n_tokens"),
        TOKENIZER_PATH,
    )
    expected_rows = [
        (doc_id, expected(text), "extra") for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(counts_df.select("doc_id", "n_tokens", "count"), expected_rows)
    assert count_tokens(documents(spark, []), TOKENIZER_PATH).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(documents(spark, []), get_tokenizer_path("byte_bpe_50k.json"))


def test_query_counts_sample_corpus_without_shuffle(spark, data_root):
    result_df = document_token_counts(spark, str(data_root / "sf0.001"))
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    expected_counts = [
        (doc["doc_id"], len(doc["text"].encode()), expected(doc["text"]))
        for doc in docs
    ]
    assert_rows(result_df, [(*row, row[2] > 2048) for row in expected_counts])
    assert "Exchange" not in get_physical_plan(result_df)
