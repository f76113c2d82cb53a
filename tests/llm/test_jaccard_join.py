"""Test the prefix-tree Jaccard join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from skyledger.llm.prefix_tree import TokenSets, build_tree, find_similar_sets
from skyledger.llm.queries import near_duplicate_components
from tests.comparing import assert_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    make_shingles,
    run_reference_sql,
    with_conflicting_columns,
    split_words,
)


def brute_force_clusters(rows, width, threshold):
    shingle_sets = [make_shingles(split_words(text), width) for _, text in rows]

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)

    neighbors = [
        {j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)}
        for i, a in enumerate(shingle_sets)
    ]
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = {index}, {index}
        while frontier := set().union(*(neighbors[n] for n in frontier)) - visited:
            visited |= frontier
        ids = [rows[n][0] for n in visited if rows[n][0] is not None]
        yield doc_id, len(shingle_sets[index]), min(ids, default=None), len(
            neighbors[index]
        )


def make_near_duplicate_rows():
    """Build duplicates, borderline near duplicates, a transitive chain and shared boilerplate."""
    rng = random.Random(4)
    texts = ["a b", "A  B", "a b c", "b a"]
    for seed, cluster_size in enumerate([2, 3, 8, 90]):
        for _ in range(cluster_size):
            words = generate_text(seed, 110).split()[: rng.choice([100, 110, 110])]
            for _ in range(rng.randrange(4)):
                words[rng.randrange(0, len(words), 9)] = f"edit{rng.randrange(40)}"
            texts.append(" ".join(words))
    chain_words = generate_text(50, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 240, 6)]
    texts += [
        f"{generate_text(60, 80)} {generate_text(61 + n, 1 + n // 2)}"
        for n in range(40)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def make_token_sets(raw_sets, weights, unshared_counts):
    tokens = np.array([token for token_set in raw_sets for token in sorted(token_set)])
    sizes = (
        np.array([weights[list(token_set)].sum() for token_set in raw_sets])
        + unshared_counts
    )
    return TokenSets(
        tokens,
        lengths_to_offsets([len(token_set) for token_set in raw_sets]),
        weights,
        sizes,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.sets(strategies.integers(0, 7), min_size=1), min_size=1
    ),
    strategies.fractions(Fraction(1, 20), 1, max_denominator=20),
)
def test_pruning_preserves_all_similar_pairs(raw_sets, threshold):
    weights = np.array([1, 2, 1, 5, 1, 3, 9, 1])
    set_ids = np.arange(len(raw_sets))
    sets = make_token_sets(raw_sets, weights, set_ids % 3)
    actual = {
        (a, b)
        for a, matches in find_similar_sets(sets, set_ids, set_ids, threshold)
        for b in matches
    }
    pairs = product(set_ids, set_ids)
    overlaps = {
        (a, b): int(weights[list(raw_sets[a] & raw_sets[b])].sum()) for a, b in pairs
    }
    unions = {
        pair: int(sets.sizes[list(pair)].sum() - count)
        for pair, count in overlaps.items()
    }
    assert actual == {
        pair for pair, count in overlaps.items() if count >= threshold * unions[pair]
    }


def test_common_prefix_is_stored_once():
    sets = make_token_sets([{0, 1, 2}, {0, 1}, {0, 1, 3, 4}], np.ones(5, int), 0)
    (node,) = build_tree(sets, np.arange(3))
    assert (node.edge.tolist(), node.ending, node.most_remaining) == ([0, 1], [1], 2)
    assert [child.edge.tolist() for child in node.children] == [[2], [3, 4]]


@pytest.mark.parametrize(
    "width, similarity, tile_load", [(4, "0.85", 1500), (5, "0.8", 10**6)]
)
def test_components_and_degrees_match_brute_force(spark, width, similarity, tile_load):
    rows = [
        *make_near_duplicate_rows(),
        *make_edge_case_rows(),
        (7000, f"{generate_text(9005, 120_000)} and more"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "component_id", "shingles", "text_id"
    )
    components_df = find_jaccard_components(
        docs_df, width, float(similarity), tile_load
    )
    assert_rows(components_df, brute_force_clusters(rows, width, Fraction(similarity)))


def test_keeps_one_row_per_component(spark):
    text = generate_text(1, 100)
    expected = [
        (2, f"{text} too"),
        (2, generate_text(2, 30)),
        (None, generate_text(3, 30)),
        (7, None),
        (8, ""),
    ]
    rows = [
        *expected,
        expected[0],
        expected[0],
        (5, text),
        (6, text.replace("a", "A")),
        (None, text),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        deduped_df.select("doc_id", "text", "digest"),
        [(*row, "extra") for row in expected],
    )


def test_handles_empty_input(spark):
    assert find_jaccard_components(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    result_df = near_duplicate_components(spark, str(data_root / "sf0.01"))
    assert_rows(
        result_df, run_reference_sql("near_duplicate_components", data_root / "sf0.01")
    )
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
