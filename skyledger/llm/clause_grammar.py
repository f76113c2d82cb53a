"""A weighted finite-state grammar for abusive clauses, composed from five small transducers.

A symbol is a set of tags, initially just the class of a word or punctuation mark. Each transducer
forwards its input and adds its own tag to the closing punctuation of any clause it matches.
Weights multiply along a path and under composition (Mohri, Pereira and Riley, 2002), so the composed
transducer emits a pattern and an abuse score for every clause containing an insult or a threat.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import concat_ranges

WORD_CLASSES = (
    "word",
    "insult",
    "threat",
    "target",
    "negation",
    "report",
    "pause",
    "stop",
)

Symbol = frozenset[str]

_ABUSE_CLASSES = frozenset({"insult", "threat"})
_CLAUSE_END_CLASSES = frozenset({"pause", "stop"})


class Transducer(NamedTuple):
    """A deterministic transducer: `arc(state, symbol)` returns (next state, output, weight)."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` to `second`."""

    def arc(state: tuple, symbol: Symbol) -> tuple[tuple, Symbol, float]:
        first_state, intermediate, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), arc)


def build_mention_transducer(word_class: str, tag: str) -> Transducer:
    """Build a transducer that tags clauses containing a word of `word_class`."""

    def arc(seen: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
        if symbol & _CLAUSE_END_CLASSES:
            return False, symbol | {tag} if seen else symbol, 1.0
        return seen or word_class in symbol, symbol, 1.0

    return Transducer(False, arc)


def target(aimed: float, stray_insult: float, stray_threat: float) -> Transducer:
    """Build a transducer that weights matched clauses by whether they target someone.

    Targeted clauses get the weight `aimed`. Untargeted ones, such as the harmless "kill the job",
    get `stray_insult` or `stray_threat`.
    """

    def arc(has_target: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
        if not symbol & _CLAUSE_END_CLASSES:
            return has_target or "target" in symbol, symbol, 1.0
        if symbol <= _CLAUSE_END_CLASSES:
            return False, symbol, 1.0
        if has_target:
            return False, symbol | {"targeted"}, aimed
        return False, symbol, stray_insult if "insulting" in symbol else stray_threat

    return Transducer(False, arc)


def build_scope_transducer(
    cue_class: str, tag: str, weight: float, reach: int | None
) -> Transducer:
    """Build a transducer that tags clauses whose abusive words are all in the scope of a cue.

    A `cue_class` word covers the next `reach` words of its clause, or the rest of its sentence if
    `reach` is None.
    """

    def arc(state: tuple, symbol: Symbol) -> tuple[tuple, Symbol, float]:
        remaining, all_in_scope = state
        if symbol & _CLAUSE_END_CLASSES:
            next_state = (remaining if reach is None and "pause" in symbol else 0, None)
            return (
                (next_state, symbol | {tag}, weight)
                if all_in_scope
                else (next_state, symbol, 1.0)
            )
        if cue_class in symbol:
            return (reach or 1, all_in_scope), symbol, 1.0
        if symbol & _ABUSE_CLASSES:
            all_in_scope = remaining > 0 and all_in_scope is not False
        return (
            (max(remaining - 1, 0) if reach else remaining, all_in_scope),
            symbol,
            1.0,
        )

    return Transducer((0, None), arc)


def build_abuse_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported speech transducers, in order."""
    transducers = [
        build_mention_transducer("insult", "insulting"),
        build_mention_transducer("threat", "threatening"),
        target(aimed=0.95, stray_insult=0.6, stray_threat=0.05),
        build_scope_transducer("negation", "negated", 0.15, reach=3),
        build_scope_transducer("report", "reported", 0.3, reach=None),
    ]
    return reduce(compose, transducers)


class ClauseMatcher:
    """Transition tables for a grammar's reachable states, with its `patterns` and `weights`."""

    def __init__(self, grammar: Transducer) -> None:
        states, weights = [grammar.start], {}
        self._next, emissions = [], []
        for state in states:
            arcs = [grammar.arc(state, frozenset({name})) for name in WORD_CLASSES]
            states += dict.fromkeys(
                next_state for next_state, _, _ in arcs if next_state not in states
            )
            self._next.append([states.index(next_state) for next_state, _, _ in arcs])
            emissions.append(
                [
                    " ".join(sorted(output.difference(WORD_CLASSES)))
                    for _, output, _ in arcs
                ]
            )
            weights |= {name: arc[2] for name, arc in zip(emissions[-1], arcs) if name}
        self.patterns = list(weights)
        self.weights = np.array(list(weights.values()))
        pattern_ids = {name: i for i, name in enumerate(self.patterns)}
        self._emits = np.array(
            [[pattern_ids.get(name, -1) for name in row] for row in emissions]
        )

    def match(self, class_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and pattern id of each matched clause.

        `class_ids` must end with a stop. A stop resets the transducer to its start state, so only
        sentences containing an insult or a threat are scanned.
        """
        stop_positions = np.flatnonzero(class_ids == WORD_CLASSES.index("stop"))
        abuse_positions = np.flatnonzero(
            np.isin(class_ids, [WORD_CLASSES.index(name) for name in _ABUSE_CLASSES])
        )
        sentence_indices = np.unique(np.searchsorted(stop_positions, abuse_positions))
        starts = np.append(0, stop_positions + 1)[sentence_indices]
        positions = concat_ranges(starts, stop_positions[sentence_indices] + 1 - starts)

        symbols = class_ids[positions]
        states = accumulate(
            symbols.tolist(), lambda state, symbol: self._next[state][symbol], initial=0
        )
        pattern_ids = self._emits[np.fromiter(states, np.int64, len(symbols)), symbols]
        return positions[pattern_ids >= 0], pattern_ids[pattern_ids >= 0]
