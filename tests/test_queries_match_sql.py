"""Compare catalog queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from skyledger.catalog import QUERIES
from skyledger.schemas import DATASET_SCHEMAS
from skyledger.sql_checks import load_sql
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.samples import write_tables

SQL = load_sql()
GUIDE = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()


def get_documented_columns(name: str) -> list[str]:
    entry = GUIDE.partition(f"### {name}\n")[2]
    return re.findall(r"`(\w+)`", entry.partition("Columns:")[2].partition(".")[0])


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, data_root, awkward_dir, tmp_path_factory):
    """Run the selected query checks concurrently, since one small query leaves most cores idle."""
    data_dir = {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(DATASET_SCHEMAS, ())
        ),
    }[request.param]

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )
        assert result_df.columns == get_documented_columns(name)
        if name in SQL:
            assert_matches_sql(result_df, SQL[name], data_dir)
        if name not in SQL or request.param == "awkward":
            assert bool(result_df.collect()) == (request.param != "empty")

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_queries = dict.fromkeys(
        item.callspec.params["name"] for item in module_items
    )
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_result(outcomes, name):
    outcomes[name].result()
