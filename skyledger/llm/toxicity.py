"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon assigns each word a class, `clause_grammar` matches abusive clauses, and the matches are
combined with a noisy-OR: score = 1 - product of (1 - weight of the clause's pattern).
Labelled data is used to learn additional insults, in any language, and to fit the pattern weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, broadcast, col, explode, length

from skyledger.llm.arrays import (
    offsets_to_parent_indices,
    make_text_udf,
    slice_by_bytes,
    to_lists,
)
from skyledger.llm.clause_grammar import (
    WORD_CLASSES,
    ClauseMatcher,
    build_abuse_grammar,
)
from skyledger.llm.corpus import sample_labels
from skyledger.llm.words import TokenizedTexts, split_words
from skyledger.llm.workspace import scratch_tables

# English words and punctuation for each word class in the grammar.
SEED_LEXICON = {
    "insult": "asshole bastard bitch cretin dimwit dumb dumbass idiot idiots imbecile jerk loser"
    " losers moron morons scum scumbag stupid",
    "threat": "behead choke hurt kill lynch murder punch shoot stab strangle torture",
    "target": "you your yours yourself yourselves you're you'll you've you'd u him her them",
    "negation": "not no never nobody neither nor isn't aren't wasn't weren't don't doesn't didn't"
    " won't wouldn't can't cannot",
    "report": "said says wrote writes told claimed claims called quoted reported alleged according",
    "pause": ", but because although whereas",
    "stop": ".",
}

# A learned term is a whole word (marked by a trailing space) or a stem that allows a short suffix.
_LONGEST_ENDING, _SHORTEST_STEM = 3, 3

# A term is a candidate if at least this fraction of the texts containing it are toxic.
_MIN_PRECISION = 0.8

# Probability that a text with no matched clauses is still labelled toxic.
_LEAK_PROBABILITY = 0.002

_RESULT_SCHEMA = "STRUCT<score DOUBLE, n_clauses BIGINT, worst_clause STRING>"


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase words, with "." for sentence or line ends and "," for clause breaks."""
    return split_words(pc.replace_substring(texts, "\n", " . ")).rewritten(
        ("’", "'"),
        (r"[^\pL\pM\pN'.!?…,;:]+|\B'|'\B", " "),
        (r"[.!?…]+", " . "),
        (r"[,;:]+", " , "),
    )


def _get_term_variants(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the whole-word and stem variants used to look words up in the learned lexicon."""
    words = pc.binary_join_element_wise(vocabulary.cast(pa.string()), " ", "")
    stems = (
        pc.utf8_slice_codeunits(words, 0, -1 - n) for n in range(_LONGEST_ENDING + 1)
    )
    valid_stems = (
        pc.if_else(pc.less(pc.utf8_length(s), _SHORTEST_STEM), words, s) for s in stems
    )
    return [words, *valid_stems]


def _lookup_term_indices(vocabulary: pa.Array, terms: tuple[str, ...]) -> np.ndarray:
    """Return the index of each word's first match in `terms`, or `len(terms)` if there is none."""
    term_array = pa.array(terms, pa.string())
    matches = (
        pc.index_in(variant, term_array).fill_null(len(terms))
        for variant in _get_term_variants(vocabulary)
    )
    return np.minimum.reduce([indices.to_numpy() for indices in matches])


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer. `insults` extends the seed lexicon; `weights` overrides pattern weights."""

    insults: tuple[str, ...] = ()
    weights: dict[str, float] = field(default_factory=dict)
    matcher: ClauseMatcher = field(
        default_factory=lambda: ClauseMatcher(build_abuse_grammar()),
        repr=False,
        compare=False,
    )

    def clause_counts(self, texts: pa.Array) -> np.ndarray:
        """Count matched clauses by text and pattern."""
        words = _tokenize(texts)
        is_insult = _lookup_term_indices(words.vocabulary, self.insults) < len(
            self.insults
        )
        classes = np.where(
            is_insult, WORD_CLASSES.index("insult"), WORD_CLASSES.index("word")
        ).astype(np.uint8)
        for class_name, seed_words in SEED_LEXICON.items():
            in_class = pc.is_in(words.vocabulary, pa.array(seed_words.split()))
            classes[in_class.to_numpy(zero_copy_only=False)] = WORD_CLASSES.index(
                class_name
            )

        stream = np.insert(
            classes[words.codes], words.bounds[1:], WORD_CLASSES.index("stop")
        )
        match_ends, pattern_idx = self.matcher.match(stream)
        text_ends = words.bounds[1:] + np.arange(len(texts))
        counts = np.zeros((len(texts), len(self.matcher.patterns)), np.int64)
        np.add.at(counts, (np.searchsorted(text_ends, match_ends), pattern_idx), 1)
        return counts

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return each text's score, matched clause count and highest-weighted matched pattern."""
        counts = self.clause_counts(texts)
        patterns = self.matcher.patterns
        weights = np.array(list(map(self.weights.get, patterns, self.matcher.weights)))
        worst_idx = pa.array(
            ((counts > 0) * weights).argmax(axis=1), mask=~counts.any(axis=1)
        )
        fields = {
            "score": 1 - np.exp((counts * np.log1p(-weights)).sum(axis=1)),
            "n_clauses": counts.sum(axis=1),
            "worst_clause": pa.array(patterns).take(worst_idx),
        }
        return pa.record_batch(fields).to_struct_array()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency for each chunk of examples."""
    for chunk in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        words = _tokenize(chunk["text"])
        labels = chunk["label"].to_numpy()
        variants = _get_term_variants(words.vocabulary)
        encoded = pa.concat_arrays(variants).dictionary_encode()
        indices = encoded.indices.to_numpy().reshape(len(variants), -1)
        pairs = np.sort(
            offsets_to_parent_indices(words.bounds) << 32 | indices[:, words.codes],
            axis=None,
        )
        text_idx, term_idx = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
        counts = {
            "texts": np.bincount(term_idx),
            "toxic": np.bincount(term_idx, labels[text_idx]),
        }
        counts = {name: values.astype(np.int64) for name, values in counts.items()}
        yield pa.record_batch({"term": encoded.dictionary, **counts})


def _find_candidate_terms(
    examples: DataFrame, min_texts: int, max_terms: int
) -> tuple[str, ...]:
    """Return terms that occur predominantly in toxic texts, most predictive first."""
    counts = examples.mapInArrow(
        _count_terms, "term STRING, texts BIGINT, toxic BIGINT"
    )
    texts, toxic = col("texts"), col("toxic")
    totals = counts.groupBy("term").agg(
        F.sum(texts).alias("texts"), F.sum(toxic).alias("toxic")
    )
    margin = toxic - _MIN_PRECISION * texts
    candidates = totals.filter((toxic >= min_texts) & (margin >= 0))
    top_terms = candidates.orderBy(margin.desc(), length("term").desc(), "term").limit(
        max_terms
    )
    return tuple(row.term for row in top_terms.collect())


def _select_covering_terms(
    toxic_df: DataFrame, candidates: tuple[str, ...], min_texts: int
) -> tuple[str, ...]:
    """Select the candidate terms needed to cover the toxic texts.

    Each text is attributed to its two most predictive words. This excludes words that only co-occur
    with insults, such as the rare words in a toxic text with many near-duplicates.
    """

    def get_top_two(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        indices = _lookup_term_indices(words.vocabulary, candidates)[words.codes]
        pairs = np.sort(
            (offsets_to_parent_indices(words.bounds) << 32 | indices)[
                indices < len(candidates)
            ]
        )
        text_idx, term_idx = np.divmod(pairs, 1 << 32)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return pc.list_slice(to_lists(term_idx, offsets), 0, 2)

    top_two = toxic_df.select(
        make_text_udf(get_top_two, "ARRAY<BIGINT>")("text").alias("numbers")
    )
    term_counts = (
        top_two.select(explode("numbers").alias("number")).groupBy("number").count()
    )
    selected = term_counts.filter(col("count") >= min_texts).collect()
    return tuple(sorted(candidates[row.number] for row in selected))


def _fit_weights(
    model: ToxicityModel,
    examples: DataFrame,
    max_examples: int,
    prior_strength: float = 4.0,
) -> dict[str, float]:
    """Fit the noisy-OR pattern weights by expectation-maximisation.

    The grammar's default weights act as a prior with a pseudocount of `prior_strength` clauses.
    """

    def count_clauses(texts: pa.Array) -> pa.Array:
        counts = model.clause_counts(texts)
        return to_lists(counts.ravel(), np.arange(len(texts) + 1) * counts.shape[1])

    counts_df = examples.withColumn(
        "counts", make_text_udf(count_clauses, "ARRAY<BIGINT>")("text")
    )
    matched = (
        counts_df.drop("text")
        .filter(array_max("counts") > 0)
        .limit(max_examples)
        .toArrow()
    )
    weights = prior = model.matcher.weights
    counts = pc.list_flatten(matched["counts"]).to_numpy().reshape(-1, len(prior))
    total_counts = counts.sum(axis=0)
    toxic_counts = counts[matched["label"].to_numpy() == 1]
    for _ in range(100):
        toxic_prob = 1 - (1 - _LEAK_PROBABILITY) * np.exp(
            toxic_counts @ np.log1p(-weights)
        )
        expected_counts = weights * (toxic_counts / toxic_prob[:, None]).sum(axis=0)
        weights = (expected_counts + prior_strength * prior) / (
            total_counts + prior_strength
        )
    return dict(zip(model.matcher.patterns, weights.round(9).tolist()))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    min_texts: int = 2,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the texts of at most `max_examples` rows of `labels` (`doc_id`, `toxic`).

    Examples are deduplicated by text and label. A learned insult must cover `min_texts` toxic
    texts, and at most `max_terms` are added to the lexicon. With no labels, the model keeps the
    seed lexicon and the grammar's default weights.
    """
    sample = broadcast(sample_labels(labels, "toxic", max_examples))
    labelled = docs.select("doc_id", "text").join(sample, "doc_id").dropna()
    with scratch_tables(docs.sparkSession, "toxicity") as write_table:
        examples = write_table(labelled.select("text", "label").distinct())
        candidates = _find_candidate_terms(examples, min_texts, max_terms)
        model = ToxicityModel(
            _select_covering_terms(examples.filter("label = 1"), candidates, min_texts)
        )
        return replace(model, weights=_fit_weights(model, examples, max_examples))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` struct with `score` (0 to 1), `n_clauses` and the `worst_clause` pattern.

    Scoring uses the full `text` and no other column. Null and empty texts score 0. All rows,
    including duplicates, and all columns are preserved, except that an existing `toxicity` column
    is overwritten.
    """
    return docs.withColumn(
        "toxicity", make_text_udf(model.assess, _RESULT_SCHEMA)("text")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` with a toxicity score below `threshold`."""
    return docs.filter(
        make_text_udf(model.assess, _RESULT_SCHEMA)("text").score < threshold
    )
