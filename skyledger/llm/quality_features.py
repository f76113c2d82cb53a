"""Text and metadata feature views for the document quality classifiers."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, log2, pmod

from skyledger.llm.arrays import (
    from_binary,
    offsets_to_parent_indices,
    make_text_udf,
    to_lists,
)
from skyledger.llm.words import split_words

_SYMBOLS = "".join(sorted(set(string.punctuation) - set(".,;:!?'\"()-")))
_BYTE_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "'\"()-",
    _SYMBOLS,
)
# Remaining control characters and non-ASCII bytes fall into a final catch-all group.
_GROUP_OF_BYTE = np.array(
    [
        next(
            (i for i, group in enumerate(_BYTE_GROUPS) if chr(byte) in group),
            len(_BYTE_GROUPS),
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Inclusive upper bounds of the word-length bins, in characters. The last bin is unbounded.
_WORD_LENGTHS = (1, 3, 6, 10, 20)

_REPETITION_NGRAM_SIZES = (1, 2, 4)

NUM_TEXT_FEATURES = (
    len(_BYTE_GROUPS) + len(_WORD_LENGTHS) + len(_REPETITION_NGRAM_SIZES) + 4
)

NUM_METADATA_BUCKETS = 128


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of language-agnostic features per text, each ranging from 0 to about 1.

    The features are the ratios of byte groups, word-length bins and repeated words and n-grams,
    plus the text length. Ratios are square-rooted so that a linear model can pick up rare groups.
    """
    data, byte_offsets = from_binary(texts, np.uint8)
    words = split_words(texts)
    num_bytes = np.diff(byte_offsets)
    num_words = np.diff(words.bounds)
    doc_idx = offsets_to_parent_indices(words.bounds)

    def compute_ratio(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        counts = np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
        return counts / np.maximum(np.diff(offsets), 1)

    groups = _GROUP_OF_BYTE[data]
    ratios = [
        compute_ratio(groups == group, byte_offsets)
        for group in range(len(_BYTE_GROUPS) + 1)
    ]
    length_bins = np.searchsorted(
        _WORD_LENGTHS, pc.utf8_length(words.vocabulary).to_numpy()
    )[words.codes]
    ratios += [
        compute_ratio(length_bins == i, words.bounds)
        for i in range(len(_WORD_LENGTHS) + 1)
    ]

    doc_word_keys = doc_idx << 32 | words.codes
    ratios.append(compute_ratio(np.diff(doc_word_keys, prepend=-1) == 0, words.bounds))
    ngram_keys = doc_word_keys
    for n in _REPETITION_NGRAM_SIZES:
        _, first_idx, ngram_ids = np.unique(
            ngram_keys, return_index=True, return_inverse=True
        )
        ratios.append(
            compute_ratio(
                first_idx[ngram_ids] != np.arange(len(ngram_ids)), words.bounds
            )
        )
        # Double the n-gram size. N-grams that would cross a document boundary get a unique key.
        positions = np.arange(len(ngram_ids))
        in_bounds = positions + 2 * n <= words.bounds[1:][doc_idx]
        ngram_keys = np.where(
            in_bounds, ngram_ids << 32 | np.roll(ngram_ids, -n), -1 - positions
        )
    return np.column_stack(
        [*np.sqrt(ratios), np.log1p(num_bytes * (num_words > 0)) / 10]
    )


def text_view() -> Column:
    """Return an array column of the `NUM_TEXT_FEATURES` features extracted from `text`."""

    def featurize(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts).astype(np.float32)
        return to_lists(features.ravel(), np.arange(len(texts) + 1) * NUM_TEXT_FEATURES)

    return make_text_udf(featurize, "ARRAY<FLOAT>")("text")


def metadata_view(categories: Sequence[str], sizes: Sequence[str]) -> Column:
    """Hash each metadata value, including null, into one of `NUM_METADATA_BUCKETS` buckets.

    The `sizes` columns are binned on a log2 scale before hashing.
    """
    values = {name: col(name).cast("string") for name in categories}
    values |= {name: floor(log2(col(name).cast("double") + 1)) for name in sizes}
    hashes = (F.hash(lit(name), value) for name, value in values.items())
    buckets = (pmod(value, lit(NUM_METADATA_BUCKETS)) for value in hashes)
    return array(*buckets).cast("ARRAY<INT>")
