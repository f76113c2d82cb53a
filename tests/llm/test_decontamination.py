"""Test the containment search against a brute-force comparison of all items and documents."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm.arrays import to_lists
from skyledger.llm.decontamination import (
    ContainmentRule,
    ItemIndex,
    decontaminate,
    mark_contamination,
)
from skyledger.llm.queries import benchmark_contamination
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    make_shingles,
    with_conflicting_columns,
)
from tests.samples import table

BENCHMARK_ITEMS = [
    (n, generate_text(100 + n, length))
    for n, length in enumerate([5, 9, 14, 14, 30, 60, 300])
]
BENCHMARK_ITEMS += [BENCHMARK_ITEMS[2], (20, None), (21, " ?! "), (22, "two words")]


def make_benchmark_df(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return table(spark, "item_id BIGINT, text STRING", rows)


def brute_force_contamination(rows, items):
    def extract_shingles(text):
        return make_shingles(re.findall(r"[^\W_]+", (text or "").lower()), 5)

    item_shingles = sorted(
        (item_id, extract_shingles(text)) for item_id, text in set(items)
    )
    for doc_id, text in rows:
        doc_shingles = extract_shingles(text)
        scores = [
            (item_id, len(doc_shingles & shingles) / len(shingles))
            for item_id, shingles in item_shingles
            if shingles
        ]
        yield doc_id, [leak for leak in scores if leak[1] >= 0.8]


def make_contaminated_rows():
    rows = [(900, "Two words."), (901, "more than two words")]
    for item_id, text in BENCHMARK_ITEMS[:7]:
        words = text.split()
        middle = len(words) // 2
        variants = [
            f'{generate_text(1, 20_000)} "{text.upper()}" {generate_text(2, 50)}',
            " ".join([*words[: middle + 4], generate_text(3, 3000), *words[middle:]]),
            *(
                " ".join([generate_text(num_dropped, 200), *words[:-num_dropped]])
                for num_dropped in (1, 2, 3, 11, 12)
            ),
        ]
        rows += [(10 * item_id + n, variant) for n, variant in enumerate(variants)]
    return rows


@pytest.mark.parametrize("block_size", [150, 10**6])
def test_matches_brute_force_on_full_truncated_and_split_items(spark, block_size):
    rows = [*make_contaminated_rows(), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(documents(spark, rows), "leaks")
    items_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    marked_df = mark_contamination(
        docs_df, with_conflicting_columns(items_df, "shingles"), block_size=block_size
    )
    expected = list(brute_force_contamination(rows, BENCHMARK_ITEMS))
    assert_rows(marked_df.select("doc_id", "leaks"), expected)
    assert (23, [(2, 0.8)]) in expected and (24, []) in expected


def test_signature_false_negatives_stay_within_miss_rate():
    rule = ContainmentRule(miss_rate=0.2)
    items = [generate_text(n, 44) for n in range(300)]
    hashes, offsets = rule.shingles(pa.array(items))
    block = pa.table(
        {"item_id": range(300), "shingles": to_lists(hashes.view(np.int64), offsets)}
    )
    texts = [
        f"{generate_text(1000 + n, 950)} {item.rsplit(' ', 8)[0]}"
        for n, item in enumerate(items)
    ]
    matches = ItemIndex(rule, block).search(pa.array(texts)).to_pylist()
    assert sum(map(bool, matches)) >= 0.8 * 300
    assert rule.signature_bits(1024, 64) < ContainmentRule().signature_bits(1024, 8)


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, BENCHMARK_ITEMS[3][1])])
    assert decontaminate(docs_df, make_benchmark_df(spark, [])).count() == 1
    assert (
        decontaminate(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS)).count() == 0
    )
    assert (
        decontaminate(
            documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_query_matches_brute_force_on_sample_corpus_without_shuffle(spark, data_root):
    docs, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(data_root / "sf0.01" / name).to_pylist()
        ]
        for name in ("documents.parquet", "benchmark.parquet")
    )
    result_df = benchmark_contamination(spark, str(data_root / "sf0.01"))
    expected = [
        (doc_id, bool(leaks), len(leaks))
        for doc_id, leaks in brute_force_contamination(docs, items)
    ]
    assert_rows(result_df.select("doc_id", "contaminated", "n_items"), expected)
    assert any(row[1] for row in expected) and "Exchange" not in get_physical_plan(
        result_df
    )
