"""Tests for column expressions: exact decimal arithmetic, UTC times and strict JSON parsing."""

import json
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit, timestamp_seconds
from pyspark.sql.types import ArrayType, StructType

from skyledger.functions import exact
from skyledger.functions.documents import is_json_object, parse_json_strict
from skyledger.functions.times import (
    Period,
    format_partition_date,
    iso_date,
    build_date_filter,
    utc_date,
    utc_text,
)
from skyledger.schemas import CURRENT_LAYOUT
from tests.samples import make_document, to_epoch_seconds, table


def evaluate(spark, sql_type, values, expression):
    df = table(spark, f"value {sql_type}", [{"value": value} for value in values])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def test_rounded_mean_of_merged_totals_matches_decimal_arithmetic(spark):
    rng = Random(1)
    groups = [
        [20.01, 20.02],
        [-20.01, -20.02],
        [1.005],
        [0.1 + 0.2, 0.03],
        [12345.675, 12345.675],
    ]
    groups += [
        [round(rng.uniform(-40, 40), rng.choice([2, 2, 3, 15])) for _ in range(size)]
        for size in [2, 4] * 150
    ]
    rows = [
        {"key": key, "part": index % 2, "v": value}
        for key, values in enumerate(groups)
        for index, value in enumerate(values)
    ]
    grouped = table(spark, "key INT, part INT, v DOUBLE", rows).groupBy("key", "part")
    partial_totals = grouped.agg(exact.total(col("v")).alias("total")).groupBy("key")
    means = dict(
        partial_totals.agg(exact.mean(exact.merge(col("total")), places=2)).collect()
    )

    for key, values in enumerate(groups):
        mean = sum(Decimal(repr(value)) for value in values) / len(values)
        assert means[key] == float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize(
    ("values", "expected"),
    [([None, None], None), ([1e300, 3e300, None], 2e300), ([1e12, -1e12, 0.03], 0.01)],
)
def test_mean_handles_nulls_and_large_values(spark, values, expected):
    assert evaluate(
        spark, "DOUBLE", values, lambda v: exact.mean(exact.total(v), 2)
    ) == [expected]


def test_pairwise_arithmetic_avoids_floating_point_error(spark):
    values = [16.06, 8.0600001, 123456.16, 1e300, None]
    other = lit(8.06)
    differences = evaluate(
        spark, "DOUBLE", values, lambda v: exact.difference(v, other)
    )
    assert differences == [8.0, 1e-7, 123448.1, 1e300, None]
    midpoints = evaluate(spark, "DOUBLE", values, lambda v: exact.midpoint(v, other))
    assert midpoints == [12.06, 8.06000005, 61732.11, 5e299, None]
    assert evaluate(spark, "DOUBLE", [0.07, 1.1], lambda v: exact.multiply(v, 3)) == [
        0.21,
        3.3,
    ]


def test_times_format_as_utc_during_session_timezone_dst_gap(spark):
    epoch_seconds = [
        0,
        to_epoch_seconds("2023-03-12 02:30:00"),
        to_epoch_seconds("2023-11-01 23:59:59"),
        None,
    ]
    assert evaluate(spark, "BIGINT", [*epoch_seconds, 2**62], utc_text) == [
        "1970-01-01 00:00:00",
        "2023-03-12 02:30:00",
        "2023-11-01 23:59:59",
        None,
        None,
    ]
    partition_dates = evaluate(
        spark,
        "BIGINT",
        epoch_seconds,
        lambda v: format_partition_date(timestamp_seconds(v)),
    )
    assert partition_dates == ["19700101", "20230312", "20231101", None]


def test_iso_date_parses_only_complete_valid_dates(spark):
    date_strings = [
        "2023-11-05",
        "2023-11-31",
        "2023-11-5",
        "2023-11-5 ",
        "05/11/2023",
        "",
        None,
    ]
    assert (
        evaluate(spark, "STRING", date_strings, iso_date)
        == [date(2023, 11, 5)] + [None] * 6
    )


def test_period_rejects_empty_date_range():
    with pytest.raises(ValueError):
        Period(date(2023, 11, 1), date(2023, 11, 1))


@pytest.mark.parametrize(("max_ranges", "extra"), [(32, []), (2, [2])])
def test_date_filter_includes_all_requested_dates(spark, max_ranges, extra):
    def to_dates(*epoch_days):
        return {date(1970, 1, 1) + timedelta(epoch_day) for epoch_day in epoch_days}

    requested_dates = to_dates(0, 1, 3, 9)
    filtered_df = spark.range(0, 12 * 86400, 3600).filter(
        build_date_filter(col("id"), requested_dates, max_ranges)
    )
    daily_counts = filtered_df.groupBy(utc_date(col("id"))).count().collect()
    assert dict(daily_counts) == dict.fromkeys(requested_dates | to_dates(*extra), 24)


def classify(text):
    return array(
        is_json_object(text), parse_json_strict(text, CURRENT_LAYOUT).isNotNull()
    )


def test_json_must_be_single_object_matching_schema(spark):
    # Synthetic response bodies, most of them intentionally invalid.
    valid = [
        "{}",
        ' {\n"main": {"temp": 20}, "new": [1]}\n',
        '{"main": null, "weather": [null]}',
    ]
    mistyped = ['{"id": "1"}', '{"id": 1.0}', '{"cod": 9999999999}', '{"weather": {}}']
    mistyped += [
        '{"main": []}',
        '{"main": {"temp": "NaN"}}',
        '{"weather": [{"id": true}]}',
    ]
    malformed = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'id': 1}",
    ]
    malformed += [
        '{"id": 1',
        '{"id": 1,}',
        '{"new": NaN}',
        '{"new": "a\nb"}',
        '{"new": 01}',
    ]
    malformed += ['{"id": 1}, {}], "new": 2}', '{}, null], "new": [1', '{}, "new": 2']

    assert evaluate(spark, "STRING", valid + mistyped + malformed, classify) == (
        [[True, True]] * len(valid)
        + [[True, False]] * len(mistyped)
        + [[False, False]] * len(malformed)
    )


def matches_spark_type(value, data_type):
    """Return whether a decoded JSON value matches a Spark type. Objects must be tuples of pairs."""
    if value is None or data_type.simpleString() == "string":
        return True
    if isinstance(data_type, StructType):
        field_types = {field.name: field.dataType for field in data_type}
        return type(value) is tuple and all(
            matches_spark_type(v, field_types[k]) for k, v in value if k in field_types
        )
    if isinstance(data_type, ArrayType):
        return type(value) is list and all(
            matches_spark_type(element, data_type.elementType) for element in value
        )
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type.simpleString())
    return (
        type(value) is int and -limit <= value < limit
        if limit
        else type(value) in (int, float)
    )


def test_json_validation_matches_python_on_fuzzed_documents(spark):
    # Generate synthetic bodies by splicing random tokens into a valid document.
    rng = Random(9)
    valid_json = json.dumps(
        {**make_document(labels=["Rain", None]), "new": [{"a": "\\é"}, -1.5e3, True]}
    )
    tokens = [
        *'{}[],:"\\ \n-.e019é',
        "",
        "",
        "null",
        "{}",
        "[]",
        '"x"',
        "1e2",
        "/*x*/",
        "\\u00",
    ]

    def fuzz_document():
        text = valid_json
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(tokens)
                + text[offset + rng.choice([0, 1, 1, 2, 4, 30]) :]
            )
        return text

    schema = StructType.fromDDL(CURRENT_LAYOUT)

    def classify_in_python(text):
        try:
            value = json.loads(text, object_pairs_hook=tuple)
        except ValueError:
            return [False, False]
        return [
            type(value) is tuple,
            type(value) is tuple and matches_spark_type(value, schema),
        ]

    bodies = [fuzz_document() for _ in range(20_000)]
    results = evaluate(spark, "STRING", bodies, classify)
    assert [
        body
        for body, actual in zip(bodies, results)
        if actual != classify_in_python(body)
    ] == []
