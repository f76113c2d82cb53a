"""Compare block-partitioned time-series operators and medians with per-key Python reference implementations."""

import statistics
from itertools import groupby, product
from random import Random

import pytest
from skyledger.operators.medians import compute_medians
from tests.comparing import assert_rows, rows_of
from tests.samples import table

STEP_SECONDS = 600
END_SECONDS = 9000 * STEP_SECONDS
BLOCK_LENGTHS = [1, 37 * STEP_SECONDS, END_SECONDS]


@pytest.fixture(scope="module")
def series():
    """Return sorted (dt, value) pairs per key, skewed towards key 1, with repeated and null values."""
    rng = Random(2)
    sizes = {1: 2200, 2: 60, 3: 2, 4: 1}
    values = [1.0, 1.0, 1.0, 2.5, None]
    return {
        key: [
            (dt, rng.choice(values))
            for dt in sorted(rng.sample(range(0, END_SECONDS, STEP_SECONDS), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    records = [
        {"id": key, "dt": dt, "value": v}
        for key, points in series.items()
        for dt, v in points
    ]
    Random(3).shuffle(records)
    return table(spark, "id BIGINT, dt BIGINT, value DOUBLE", records)


def test_medians_are_exact_for_ties_gaps_and_extreme_values(spark):
    rng = Random(4)
    groups = [
        [5.0],
        [1.0, 2.0],
        [-0.0, 0.0, 0.01],
        [7.0] * 50,
        [-1e300, -3.0, 4.0, 1e300],
    ]
    for stddev, size in product((0.02, 30), (9, 500)):
        groups.append([round(rng.gauss(0, stddev), 2) for _ in range(size)])
    rows = [
        {"id": key, "value": value}
        for key, values in enumerate(groups)
        for value in values
    ]
    value_counts_df = (
        table(spark, "id INT, value DOUBLE", rows).groupBy("id", "value").count()
    )
    medians_df = compute_medians(value_counts_df, ["id"], "value")
    assert_rows(
        medians_df,
        [(key, len(v), statistics.median(v)) for key, v in enumerate(groups)],
    )
