"""Encode full texts as token ids in a binary column of little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import string
import struct
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

from skyledger.llm.arrays import from_binary, make_text_udf, to_binary
from skyledger.llm.workspace import cache_per_worker

TOKEN_ID_DTYPE = np.dtype("<u4")

# Possible lead bytes of a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def _safe_cuts(config: dict) -> np.ndarray:
    """Return a lookup table of the byte pairs that the tokenizer always splits between.

    A byte-level tokenizer splits at a space after other text and at punctuation after a letter.
    No split points are assumed for other tokenizers, so they receive whole texts.
    """
    is_safe = np.zeros((256, 256), bool)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
        )
        and not any(" " in token["content"] for token in added_tokens)
    ):
        letters = string.ascii_letters.encode()
        delimiters = f"{string.punctuation}\n".encode()
        is_safe[np.ix_(list(letters), list(delimiters))] = True
        is_safe[0x21:0x7F, ord(" ")] = True
        for token in added_tokens:
            for pair in pairwise(token["content"].encode()):
                is_safe[pair] = False
    return is_safe


def _estimate_cache_entry_size(word: bytes, ids: bytes) -> int:
    return len(word) + len(ids) + 128


class CachingEncoder:
    """Encoder that matches the `tokenizers` library's output and caches ids of frequent words."""

    def __init__(self, tokenizer_json: str, memo_bytes: int = 160 * 1024**2) -> None:
        self._safe_cuts = _safe_cuts(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes, self._memo_limit = 0, memo_bytes

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without adding special tokens."""
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._safe_cuts.any():
            candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
            is_boundary[candidates] = self._safe_cuts[
                data[candidates - 1], data[candidates]
            ]
            # The last space before a word also starts a pre-token, regardless of what precedes it.
            is_boundary[
                candidates[
                    (data[candidates] == ord(" "))
                    & ~_IS_WHITESPACE_LEAD_BYTE[data[candidates + 1]]
                ]
            ] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary(data, boundaries).dictionary_encode()
        encoded_words = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_offsets = from_binary(
            pa.array(encoded_words, pa.binary()).take(words.indices), TOKEN_ID_DTYPE
        )
        return to_binary(ids, word_offsets[np.searchsorted(boundaries, text_offsets)])

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._memo_bytes > self._memo_limit:
            # Frequent words tend to be cached first, so evict the newer half of the cache.
            while self._memo_bytes > self._memo_limit // 2:
                self._memo_bytes -= _estimate_cache_entry_size(*self._memo.popitem())
        lookups = zip(words, map(self._memo.get, words))
        return [self._learn(word) if ids is None else ids for word, ids in lookups]

    def _learn(self, word: bytes) -> bytes:
        ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        self._memo[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        self._memo_bytes += _estimate_cache_entry_size(word, packed)
        return packed


def encode_texts(
    docs_df: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Add `token_ids`, the ids of the full `text` followed by `end_id` if given.

    Null text is treated as empty. The tokenizer file is read on the driver and shipped to the
    executors.
    """
    get_encoder = cache_per_worker(
        docs_df.sparkSession, CachingEncoder, Path(tokenizer_path).read_text("utf-8")
    )
    ids = make_text_udf(lambda texts: get_encoder().encode(texts), "BINARY")("text")
    eos_bytes = np.array([] if end_id is None else [end_id], TOKEN_ID_DTYPE).tobytes()
    return docs_df.withColumn("token_ids", concat(ids, lit(eos_bytes)))
