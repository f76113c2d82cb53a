"""Tests that tokenization, chunking and sequence packing are lossless and respect capacity limits."""

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from skyledger.llm.corpus import get_tokenizer_path
from skyledger.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from skyledger.llm.queries import packed_documents, build_packing_plan
from skyledger.llm.token_ids import CachingEncoder, encode_texts
from tests.comparing import assert_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x85",
    "'s",
    "a",
    "é",
    "7",
    "!",
    "<|endoftext|>",
]
FRAGMENTS += ["'", "r", "e", "|", "_"]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def compute_reference_chunks(rows, max_length):
    for doc_id, text in rows:
        ids = [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -max_length))):
            start = max(end - max_length, 0)
            yield doc_id, piece_index, start, end - start, packed(ids[start:end])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(
        Path(get_tokenizer_path(name)).read_text("utf-8"), memo_bytes=5000
    )
    fragments = strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=3)

    @settings(max_examples=200, deadline=None, database=None)
    @given(strategies.lists(strategies.lists(fragments).map("".join), min_size=1))
    def assert_matches_reference(texts):
        expected = [
            packed(reference_tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_matches_reference()


def test_best_fit_minimizes_weighted_remaining_capacity():
    lengths = np.array([80, 40, 41, 10])
    sequence_ids, offsets = pack_best_fit(
        lengths, SequenceCapacity(100, weights=(1, 0, 0))
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 40, 81])
    assert pack_best_fit(lengths, SequenceCapacity(100, weights=(1, 0, 1)))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(lengths, SequenceCapacity(100, documents=2))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]


def test_sequences_contain_each_token_once_and_respect_capacity_limits(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n % 90)) for n in range(300)),
    ]
    capacity = SequenceCapacity(tokens=256, documents=4, attention_share=0.5)
    docs_df = with_conflicting_columns(
        documents(spark, rows), "token_ids", "piece", "total", "length"
    )
    pieces_df = split_into_pieces(
        encode_texts(docs_df, TOKENIZER_PATH, end_id=0), capacity
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset"), capacity, group_size=500
    )

    actual = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        lengths = np.array(sequence.lengths)
        assert (
            lengths.sum() <= 256
            and len(lengths) <= 4
            and lengths @ lengths <= 256**2 / 2
        )
        chunks = np.split(
            np.frombuffer(sequence.token_ids, "<u4"), lengths.cumsum()[:-1]
        )
        actual.update(zip(sequence.doc_ids, map(packed, chunks)))
    assert actual == Counter(
        (row[0], row[4])
        for row in compute_reference_chunks(rows, capacity.longest_piece)
    )


def test_empty_input_produces_empty_packing_plan(spark):
    assert build_packing_plan(documents(spark, [])).collect() == []


def test_query_packs_sample_corpus_near_optimally(spark, data_root):
    plan_df = packed_documents(spark, str(data_root / "sf0.01"))
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    reference_chunks = compute_reference_chunks(zip(docs["doc_id"], docs["text"]), 2048)
    expected = [(*row[:4], zlib.crc32(row[4])) for row in reference_chunks]
    assert_rows(plan_df.drop("sequence_id", "offset"), expected)
    assert [dtype for _, dtype in plan_df.dtypes] == ["bigint", "int", *["bigint"] * 5]

    sequence_lengths = Counter()
    for piece in plan_df.orderBy("offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.005 * math.ceil(sequence_lengths.total() / 2048)
