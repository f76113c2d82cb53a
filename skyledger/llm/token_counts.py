"""Compute exact token counts without materializing the tokens.

Texts are split into fixed-length chunks, possibly mid-word, and a counting transducer processes
all chunks in parallel. This gives each chunk a state map from every possible entry state to the
exit state and the number of tokens emitted. Map composition is associative, so a parallel prefix
scan recovers the actual state path and the cumulative count (Ladner and Fischer, 1980). One very
long text is therefore processed as fast as many short ones, and no shuffle is needed.
"""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.arrays import lengths_to_offsets, make_text_udf
from skyledger.llm.bpe_transducer import (
    START_STATE,
    CountingTransducer,
    check_supported,
)
from skyledger.llm.workspace import cache_per_worker

_LOOKBACK_SYMBOLS = 16


class StateMaps(NamedTuple):
    """Per-chunk state transitions and token counts.

    Entry `e` of chunk `c` emits `emitted[c, e]` tokens and transitions to entry `leads_to[c, e]` of
    the next chunk. Entry 0 of the first chunk is the start state.
    """

    leads_to: np.ndarray
    emitted: np.ndarray


def build_state_maps(transducer: CountingTransducer, chunks: np.ndarray) -> StateMaps:
    """Build a state map for each row of `chunks`, covering all exit states of the previous row.

    Each chunk is first run from a state guessed from the few preceding symbols. Any exit state
    missing from the next chunk's map is added as an entry state, until no new states appear.
    """
    num_chunks = len(chunks)
    guessed_states, _ = transducer.run(
        np.full(num_chunks, START_STATE), chunks[:, -_LOOKBACK_SYMBOLS:]
    )
    pending, entry_states = np.arange(num_chunks), [
        np.concatenate(([START_STATE], guessed_states))
    ]
    transitions, emitted = [], []
    while len(pending):
        exit_states, token_counts = transducer.run(
            entry_states[-1][pending], chunks[pending]
        )
        matches = np.stack(
            [states[pending + 1] == exit_states for states in entry_states], axis=1
        )
        is_new = ~matches.any(axis=1)
        transitions.append(np.zeros(num_chunks, np.int64))
        transitions[-1][pending] = np.where(
            is_new, len(entry_states), matches.argmax(axis=1)
        )
        emitted.append(np.zeros(num_chunks, np.int64))
        emitted[-1][pending] = token_counts
        entry_states.append(np.full(num_chunks + 1, -1))
        entry_states[-1][pending[is_new] + 1] = exit_states[is_new]
        pending = np.flatnonzero(entry_states[-1][:num_chunks] >= 0)
    return StateMaps(np.stack(transitions, axis=1), np.stack(emitted, axis=1))


def prefix_scan(maps: StateMaps) -> StateMaps:
    """Compose the state maps with an inclusive prefix scan, in O(log n) steps."""
    transitions = maps.leads_to.copy()
    emitted = maps.emitted.copy()
    stride = 1
    while stride < len(transitions):
        entry_idx = transitions[:-stride]
        emitted[stride:] = emitted[:-stride] + np.take_along_axis(
            emitted[stride:], entry_idx, axis=1
        )
        transitions[stride:] = np.take_along_axis(
            transitions[stride:], entry_idx, axis=1
        )
        stride *= 2
    return StateMaps(transitions, emitted)


def count_tokens_per_text(
    transducer: CountingTransducer, texts: list[str], chunk_length: int
) -> np.ndarray:
    """Return the number of tokens in each text."""
    transducer.make_room()
    prepared = [transducer.prepare(text) for text in texts]
    # Pad each text with at least one space to flush its last tokens and reset to the start state.
    chunk_counts = [len(text) // chunk_length + 1 for text in prepared]
    padded = "".join(
        text.ljust(count * chunk_length) for text, count in zip(prepared, chunk_counts)
    )
    symbols = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), "<u4")
    cumulative = prefix_scan(
        build_state_maps(transducer, symbols.reshape(-1, chunk_length))
    ).emitted[:, 0]
    return np.diff(cumulative[lengths_to_offsets(chunk_counts)[1:] - 1], prepend=0)


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, chunk_length: int = 256
) -> DataFrame:
    """Add `n_tokens`, the number of ids the `tokenizers` library produces for the full `text`.

    No BOS or EOS token is added, and a special token appearing in a text counts as one token. Null
    and empty texts have 0 tokens. All rows and columns are preserved, including duplicate rows; an
    existing `n_tokens` column is replaced. The tokenizer file is read on the driver and shipped to
    the executors.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    check_supported(tokenizer_json)
    get_transducer = cache_per_worker(
        docs_df.sparkSession, CountingTransducer, tokenizer_json
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            count_tokens_per_text(get_transducer(), texts.to_pylist(), chunk_length)
        )

    return docs_df.withColumn("n_tokens", make_text_udf(count_batch, "BIGINT")("text"))
