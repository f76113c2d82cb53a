"""Similarity join of bounded groups of ordered, weighted token sets using a compressed prefix tree.

The build side is indexed in the tree. The probe sets traverse it as a batch, each tracking its
cumulative overlap, so the overlap on an edge is computed once for all sets in the subtree. A probe
is pruned from a subtree as soon as the remaining weight on either side cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby
from os.path import commonprefix

import numpy as np

from skyledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)


class TokenSets:
    """Weighted token sets with an inverted index from tokens to sets.

    Set `i` contains `tokens[offsets[i]:offsets[i + 1]]`, sorted ascending, and has `sizes[i]`
    elements in total. Token `t` represents `weights[t]` elements. Elements unique to one set do
    not need a token.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.tokens = tokens
        self.bounds = offsets
        self.weights = weights
        self.sizes = sizes
        set_ids = offsets_to_parent_indices(offsets)
        self._keys = set_ids * len(weights) + tokens
        self._running_weight = lengths_to_offsets(weights[tokens])
        self._holders = set_ids[np.argsort(tokens)]
        self._holder_counts = np.bincount(tokens)
        self._holder_starts = lengths_to_offsets(self._holder_counts)

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Return each set's weighted overlap with `tokens`."""
        counts = self._holder_counts[tokens]
        set_ids = self._holders[concat_ranges(self._holder_starts[tokens], counts)]
        weights = np.repeat(self.weights[tokens], counts)
        return np.bincount(set_ids, weights, len(self.sizes)).astype(np.int64)

    def remaining(self, set_ids: np.ndarray, token: int) -> np.ndarray:
        """Return the total weight of the tokens after `token` for each set in `set_ids`."""
        suffix_starts = np.searchsorted(
            self._keys, set_ids * len(self.weights) + token, "right"
        )
        return (
            self._running_weight[self.bounds[set_ids + 1]]
            - self._running_weight[suffix_starts]
        )


@dataclass
class Node:
    """A tree node: incoming `edge` tokens, and subtree bounds on set size and remaining weight."""

    edge: np.ndarray
    least_size: int
    most_remaining: int
    ending: list[int]
    children: list[Node] = field(default_factory=list)


def build_tree(sets: TokenSets, set_ids: np.ndarray) -> list[Node]:
    """Build a prefix tree over the sets in `set_ids` and return the root's children."""
    paths = {
        i: sets.tokens[sets.bounds[i] : sets.bounds[i + 1]].tolist() for i in set_ids
    }
    root_children: list[Node] = []
    stack = [(root_children, sorted(paths, key=paths.get), 0)]
    while stack:
        siblings, subtree_ids, depth = stack.pop()
        for _, group in groupby(subtree_ids, lambda set_id: paths[set_id][depth]):
            branch = list(group)
            prefix = commonprefix([paths[branch[0]], paths[branch[-1]]])
            node = Node(
                edge=np.array(prefix[depth:]),
                least_size=sets.sizes[branch].min(),
                most_remaining=sets.remaining(np.array(branch), prefix[-1]).max(),
                ending=[
                    set_id for set_id in branch if len(paths[set_id]) == len(prefix)
                ],
            )
            siblings.append(node)
            stack.append((node.children, branch[len(node.ending) :], len(prefix)))
    return root_children


def find_similar_sets(
    sets: TokenSets, build_ids: np.ndarray, probe_ids: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield build-side set ids with the probes whose Jaccard similarity is at least `threshold`."""
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(
        overlap: np.ndarray, candidates: np.ndarray, size: int
    ) -> np.ndarray:
        return overlap * (numerator + denominator) >= numerator * (
            sets.sizes[candidates] + size
        )

    initial_overlap = np.zeros(len(probe_ids), np.int64)
    stack = [(node, probe_ids, initial_overlap) for node in build_tree(sets, build_ids)]
    while stack:
        node, candidates, overlap = stack.pop()
        overlap = overlap + sets.overlaps(node.edge)[candidates]
        max_remaining = np.minimum(
            sets.remaining(candidates, node.edge[-1]), node.most_remaining
        )
        can_match = meets_threshold(
            overlap + max_remaining, candidates, node.least_size
        )
        candidates, overlap = candidates[can_match], overlap[can_match]
        if len(candidates):
            for set_id in node.ending:
                yield set_id, candidates[
                    meets_threshold(overlap, candidates, sets.sizes[set_id])
                ]
            stack += [(child, candidates, overlap) for child in node.children]
