"""Compile a BPE tokenizer with end-of-word suffixes to a deterministic transducer over code points.

A state is the character class of the current pre-token plus the pending bytes whose tokenization
can still change. Each transition is annotated with the number of tokens it finalizes. BPE needs
only bounded lookahead (Berglund and van der Merwe, 2023), so the state set is finite, but it is too
large to enumerate: each transition is compiled lazily from the merge table on first use.
"""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC

from skyledger.llm.words import HASH_MULTIPLIER

START_STATE = 0

# The normalization and pre-tokenization rules that the transducer implements.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_PRE_TOKENIZER_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_NORMALIZER_STEPS = [("NFC", None), ("Replace", r"\s+"), ("Lowercase", None)]
_NORMALIZER_STEPS += [("Split", _PRE_TOKENIZER_PATTERN), ("ByteLevel", None)]

_SPACE, _LETTER, _DIGIT, _SIGN, _APOSTROPHE = " a0!'"

# A lone surrogate never occurs in valid text, so it is a safe placeholder for special tokens.
_SPECIAL_TOKEN_MARKER = "\ud800"

_SYMBOL_BITS, _COUNT_BITS = 21, 16
_NO_MERGE = 1 << 62


def check_supported(tokenizer_json: str) -> None:
    """Raise `ValueError` if the tokenizer definition cannot be compiled."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    steps = [
        *(spec["normalizer"] or {}).get("normalizers", ()),
        *(spec["pre_tokenizer"] or {}).get("pretokenizers", ()),
    ]
    if (
        [(step["type"], step.get("pattern", {}).get("Regex")) for step in steps]
        != _NORMALIZER_STEPS
        or not model.get("end_of_word_suffix")
        or any(
            map(model.get, ("dropout", "ignore_merges", "continuing_subword_prefix"))
        )
        or any(
            token["normalized"] or token["single_word"]
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE with word ends can be compiled"
        )


class _TransitionRules:
    """Per-character state transitions. A state is a character class followed by pending bytes."""

    def __init__(self, tokenizer_json: str) -> None:
        model = json.loads(tokenizer_json)["model"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._word_end = model["end_of_word_suffix"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        tokens = (token.removesuffix(self._word_end) for token in model["vocab"])
        self._beginnings = {
            token[: end + 1] for token in tokens for end in range(len(token))
        }
        self._alphabet: dict[str, list[tuple[str, str]]] = {}

    def read(self, state: str, character: str) -> tuple[str, int]:
        """Consume one character and return the next state and the number of tokens emitted."""
        if character == _SPECIAL_TOKEN_MARKER:
            return _SPACE, self.read(state, " ")[1] + 1
        if character not in self._alphabet:
            normalized = self._normalizer.normalize_str(character)
            self._alphabet[character] = [self._classify(char) for char in normalized]
        total = 0
        for char_class, char_bytes in self._alphabet[character]:
            state, num_emitted = self._advance(state, char_class, char_bytes)
            total += num_emitted
        return state, total

    def _classify(self, character: str) -> tuple[str, str]:
        """Return a character's class and bytes, using the tokenizer's own Unicode version."""
        pre_tokenize = self._splitter.pre_tokenize_str
        if not (pre_tokens := pre_tokenize(character)):
            return _SPACE, ""
        matches = (
            char_class
            for char_class in (_LETTER, _SIGN)
            if len(pre_tokenize(char_class + character)) == 1
        )
        return next(matches, _DIGIT), pre_tokens[0][0]

    def _advance(self, state: str, char_class: str, char_bytes: str) -> tuple[str, int]:
        current_class, pending, num_emitted = state[0], state[1:], 0
        if current_class == _APOSTROPHE:
            if pending + char_bytes in _CONTRACTIONS:
                return _SPACE, self._close(pending + char_bytes)
            if char_bytes and any(
                contraction.startswith(pending + char_bytes)
                for contraction in _CONTRACTIONS
            ):
                return state + char_bytes, 0
            if pending == "'":
                current_class = _SIGN
            else:
                current_class, pending, num_emitted = (
                    _LETTER,
                    pending[1:],
                    self._close("'"),
                )
        if char_class != current_class or char_class in (_SPACE, _DIGIT):
            next_class = _APOSTROPHE if char_bytes == "'" else char_class
            return next_class + char_bytes, num_emitted + self._close(pending)
        pending += char_bytes
        final_tokens = self._settled(pending)
        return char_class + pending[sum(map(len, final_tokens)) :], num_emitted + len(
            final_tokens
        )

    def _settled(self, pending: str) -> list[str]:
        """Return the leading tokens that are final regardless of where the last token starts."""
        if pending in self._beginnings:
            return []
        split_points = (
            i for i in range(1, len(pending)) if pending[i:] in self._beginnings
        )
        return commonprefix([self._merged(list(pending[:i])) for i in split_points])

    def _close(self, pending: str) -> int:
        return (
            len(self._merged([*pending[:-1], pending[-1] + self._word_end]))
            if pending
            else 0
        )

    def _merged(self, tokens: list[str]) -> list[str]:
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            merge_index = ranks.index(min_rank)
            tokens[merge_index] += tokens.pop(merge_index + 1)
            del ranks[merge_index]
            for left in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(ranks))
            ):
                ranks[left] = get_rank((tokens[left], tokens[left + 1]), _NO_MERGE)
        return tokens


class CountingTransducer:
    """Count tokens, caching transitions in an array-backed hash table of `2 ** table_bits` slots."""

    def __init__(self, tokenizer_json: str, table_bits: int = 21) -> None:
        self._rules = _TransitionRules(tokenizer_json)
        special_tokens = [
            token["content"] for token in json.loads(tokenizer_json)["added_tokens"]
        ]
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._table_bits = table_bits
        self._forget()

    def _forget(self) -> None:
        self._states = [_SPACE]
        self._numbers = {_SPACE: START_STATE}
        self._table = np.full((1 << self._table_bits, 2), -1, np.int64)
        self._displaced: dict[int, int] = {}
        self._compiled = 0

    def make_room(self) -> None:
        """Clear the cache if it is more than half full, invalidating existing state IDs."""
        if 2 * self._compiled > len(self._table):
            self._forget()

    def prepare(self, text: str) -> str:
        """Replace each special token in `text` with a single marker and NFC-normalize the rest."""
        parts = self._specials.split(text)
        return _SPECIAL_TOKEN_MARKER.join(
            (
                part
                if unicodedata.is_normalized("NFC", part)
                else NFC().normalize_str(part)
            )
            for part in parts
        )

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of `symbols` from its state and return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(symbols.T):
            keys = states << _SYMBOL_BITS | column
            slots = (
                keys.view(np.uint64) * HASH_MULTIPLIER >> (64 - self._table_bits)
            ).view(np.int64)
            stored_keys, arcs = self._table.take(slots, axis=0).T
            misses = np.flatnonzero(stored_keys != keys)
            arcs[misses] = list(
                map(self._arc, keys[misses].tolist(), slots[misses].tolist())
            )
            states = arcs >> _COUNT_BITS
            counts += arcs & ((1 << _COUNT_BITS) - 1)
        return states, counts

    def _arc(self, key: int, slot: int) -> int:
        """Return a transition's packed target state and token count, compiling it on first use."""
        if key in self._displaced:
            return self._displaced[key]
        stored_key, arc = self._table[slot].tolist()
        if stored_key == key:
            return arc
        source_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
        target_state, num_emitted = self._rules.read(
            self._states[source_id], chr(symbol)
        )
        if self._numbers.setdefault(target_state, len(self._states)) == len(
            self._states
        ):
            self._states.append(target_state)
        arc = self._numbers[target_state] << _COUNT_BITS | num_emitted
        if stored_key < 0:
            self._table[slot] = key, arc
        else:
            self._displaced[key] = arc
        self._compiled += 1
        return arc
