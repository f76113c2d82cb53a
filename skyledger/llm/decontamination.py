"""Detect benchmark contamination with a size-partitioned MinHash containment search.

An item inside a long document has high containment but very low Jaccard similarity, so no single
MinHash length suits all pairs. As in LSH Ensemble (Zhu et al., 2016), the shingle sets are
partitioned by size, here on both sides, and the signature length for each pair of partitions is
derived from its size bounds. Signatures use one permutation hashing (Li, Owen and Zhang, 2012): the
hash range is split into equal bins, and each set keeps its minimum hash per bin. Sets that collide
in any bin become candidate pairs, and every candidate is verified against the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from skyledger.llm.arrays import (
    lengths_to_offsets,
    find_run_starts,
    concat_ranges,
    find_run_offsets,
    make_text_udf,
    to_lists,
)
from skyledger.llm.words import build_shingle_sets, split_words
from skyledger.llm.workspace import cache_per_worker
from skyledger.runtime import materialize

_MATCHES_SCHEMA = "ARRAY<STRUCT<item_id BIGINT, containment DOUBLE>>"

# Partition upper bounds: a set of n shingles is assigned to the smallest limit >= n.
_SIZE_LIMITS = 2 ** np.arange(40)


@dataclass(frozen=True)
class ContainmentRule:
    """Criteria for deciding whether a document contains a benchmark item.

    A document matches if it has at least a `threshold` fraction of the item's `width`-word shingles.
    Words are case-insensitive runs of letters and digits. The false negative probability is below
    `miss_rate`, regardless of where the shingles occur in the document.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-9

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return build_shingle_sets(
            split_words(texts).rewritten((r"[^\pL\pM\pN]+", " ")), self.width
        )

    def signature_bits(self, max_doc_size: int, max_item_size: int) -> int:
        """Return log2 of the number of bins for a document partition and an item partition.

        With `load_factor` shingles per bin, a shared shingle fails to be its bin's minimum with
        probability below `load_factor / 2`. A pair is missed only if all shared shingles fail.
        """
        min_overlap = max(math.floor(self.threshold * (max_item_size // 2 + 1)), 1)
        load_factor = 2 * self.miss_rate ** (1 / min_overlap)
        return min(
            math.ceil(math.log2((max_doc_size + max_item_size) / load_factor)), 64
        )


class _SizePartition:
    """The shingle sets in one size range."""

    def __init__(
        self, hashes: np.ndarray, offsets: np.ndarray, members: np.ndarray
    ) -> None:
        sizes = np.diff(offsets)[members]
        self._hashes = hashes[concat_ranges(offsets[members], sizes)]
        self._bounds = lengths_to_offsets(sizes)
        self._owners = np.repeat(members, sizes)

    def signatures(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's minimum hash per non-empty bin, and the corresponding set indices."""
        bin_starts = find_run_starts(self._hashes >> np.uint64(64 - bits), self._bounds)
        return self._hashes[bin_starts], self._owners[bin_starts]


def _partition_by_size(
    hashes: np.ndarray, offsets: np.ndarray
) -> dict[int, _SizePartition]:
    limits = _SIZE_LIMITS[np.searchsorted(_SIZE_LIMITS, np.diff(offsets))]
    return {
        limit: _SizePartition(hashes, offsets, np.flatnonzero(limits == limit))
        for limit in np.unique(limits).tolist()
    }


class ItemIndex:
    """A MinHash index over a block of items, built lazily per size partition and signature length."""

    def __init__(self, rule: ContainmentRule, items: pa.Table) -> None:
        shingle_lists = items["shingles"].combine_chunks()
        self._rule = rule
        self._ids = items["item_id"].combine_chunks()
        self._hashes = shingle_lists.flatten().to_numpy().view(np.uint64)
        self._bounds = lengths_to_offsets(shingle_lists.value_lengths().to_numpy())
        self._partitions = _partition_by_size(self._hashes, self._bounds)
        self._tables: dict[tuple[int, int], tuple[pd.Index, np.ndarray, np.ndarray]] = (
            {}
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items contained in each text, with their exact containment scores."""
        hashes, offsets = self._rule.shingles(texts)
        pairs = np.concatenate(
            [np.empty(0, np.int64), *self._candidates(hashes, offsets)]
        )
        doc_indices, item_indices = np.divmod(np.sort(pairs), 1 << 32)
        containment = np.zeros(len(pairs))
        for i, (doc_idx, item_idx) in enumerate(
            zip(doc_indices.tolist(), item_indices.tolist())
        ):
            doc_hashes = hashes[offsets[doc_idx] : offsets[doc_idx + 1]]
            item_hashes = self._hashes[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ]
            is_shared = (
                doc_hashes.take(np.searchsorted(doc_hashes, item_hashes), mode="clip")
                == item_hashes
            )
            containment[i] = np.count_nonzero(is_shared) / len(item_hashes)

        is_match = containment >= self._rule.threshold
        fields = {
            "item_id": self._ids.take(item_indices[is_match]),
            "containment": containment[is_match],
        }
        match_offsets = np.searchsorted(
            doc_indices[is_match], np.arange(len(texts) + 1)
        )
        return to_lists(pa.record_batch(fields).to_struct_array(), match_offsets)

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the (document, item) index pairs that collide in a bin, each packed into an int64."""
        for max_doc_size, partition in _partition_by_size(hashes, offsets).items():
            for max_item_size in self._partitions:
                bits = self._rule.signature_bits(max_doc_size, max_item_size)
                keys, key_offsets, item_indices = self._table(max_item_size, bits)
                min_hashes, doc_indices = partition.signatures(bits)
                key_indices = keys.get_indexer(min_hashes)
                doc_indices = doc_indices[key_indices >= 0]
                key_indices = key_indices[key_indices >= 0]
                counts = key_offsets[key_indices + 1] - key_offsets[key_indices]
                candidate_items = item_indices[
                    concat_ranges(key_offsets[key_indices], counts)
                ]
                yield np.unique(np.repeat(doc_indices, counts) << 32 | candidate_items)

    def _table(self, limit: int, bits: int) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        if (limit, bits) not in self._tables:
            min_hashes, item_indices = self._partitions[limit].signatures(bits)
            order = np.argsort(min_hashes)
            offsets = find_run_offsets(min_hashes[order])
            self._tables[limit, bits] = (
                pd.Index(min_hashes[order[offsets[:-1]]]),
                offsets,
                item_indices[order],
            )
        return self._tables[limit, bits]


def _iter_item_blocks(
    benchmark_df: DataFrame, rule: ContainmentRule, block_size: int
) -> Iterator[pa.Table]:
    """Yield deduplicated items with their shingles, in blocks of about `block_size` shingles."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = rule.shingles(texts)
        return to_lists(hashes.view(np.int64), offsets)

    shingles = make_text_udf(compute_shingles, "ARRAY<BIGINT>")("text").alias(
        "shingles"
    )
    deduplicated_df = benchmark_df.select(
        col("item_id").cast("bigint"), "text"
    ).distinct()
    items_df = materialize(deduplicated_df.select("item_id", shingles))
    num_blocks = (
        items_df.agg(F.sum(size("shingles"))).first()[0] or 0
    ) // block_size + 1
    for block_idx in range(num_blocks):
        yield items_df.where(
            pmod(xxhash64(*items_df.columns), lit(num_blocks)) == block_idx
        ).toArrow()


def _search(docs_df: DataFrame, rule: ContainmentRule, items: pa.Table) -> Column:
    get_index = cache_per_worker(docs_df.sparkSession, partial(ItemIndex, rule), items)
    return make_text_udf(lambda texts: get_index().search(texts), _MATCHES_SCHEMA)(
        "text"
    )


def mark_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    block_size: int = 500_000,
) -> DataFrame:
    """Add a `leaks` column with the `item_id` and `containment` of each benchmark item in `text`.

    Documents are not shuffled. Items are broadcast in blocks of about `block_size` shingles, with
    one pass over the documents per block.

    All rows and columns are preserved, including duplicate rows; only an existing `leaks` column is
    overwritten. Matches are sorted by id, and duplicate items are listed once. Text that is null or
    has no words, on either side, never matches. An item shorter than one shingle matches only a
    text consisting of exactly its words.
    """
    marked_df = docs_df.withColumn("leaks", array().cast(_MATCHES_SCHEMA))
    for block_idx, items in enumerate(
        _iter_item_blocks(benchmark_df, rule, block_size)
    ):
        previous_df = materialize(marked_df) if block_idx else marked_df
        leaks = sort_array(concat("leaks", _search(docs_df, rule, items)))
        marked_df = previous_df.withColumn("leaks", leaks)
    return marked_df


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Drop the documents in which `mark_contamination` finds a benchmark item."""
    return (
        mark_contamination(docs_df, benchmark_df, rule)
        .where(size("leaks") == 0)
        .drop("leaks")
    )
