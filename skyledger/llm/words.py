"""Vectorized tokenization and shingling. Words and shingles are identified by 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.arrays import (
    lengths_to_offsets,
    find_run_starts,
    concat_ranges,
    to_lists,
)

# 2^64 divided by the golden ratio: the standard odd multiplier for hash mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def rewritten(self, *rules: tuple[str, str]) -> TokenizedTexts:
        """Apply Unicode lowercasing and regex (pattern, replacement) `rules`, then retokenize.

        The rules run once per distinct word rather than over the whole text.
        """
        normalized = pc.utf8_lower(self.vocabulary)
        for pattern, replacement in rules:
            normalized = pc.replace_substring_regex(normalized, pattern, replacement)
        tokens = split_words(normalized)
        expanded = to_lists(tokens.codes, tokens.bounds).take(self.codes)
        offsets = expanded.offsets.to_numpy()[self.bounds].astype(np.int64)
        return TokenizedTexts(tokens.vocabulary, expanded.values.to_numpy(), offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace (0x20 and 0x09 to 0x0D)."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = token_lists.values.dictionary_encode()
    nonempty_idx = np.flatnonzero(pc.binary_length(token_lists.values).to_numpy())
    offsets = np.searchsorted(nonempty_idx, token_lists.offsets.to_numpy())
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[nonempty_idx], offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of `width` values."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes


def build_shingle_sets(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes, and the per-text offsets.

    A text with fewer than `width` words produces a single shingle; one with no words produces none.
    """
    lengths = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hash_strings(
        words.vocabulary
    )[words.codes]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = hash_windows(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_idx = find_run_starts(shingles, offsets)
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)
