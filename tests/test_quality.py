"""Tests for data quality outputs and metrics, and the error bounds of approximate aggregations."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, unix_seconds

from skyledger.climate.sketches import approx_rainy_cities, build_city_sketches
from skyledger.functions.times import utc_date, week_start
from skyledger.operators.replies import union_feeds
from skyledger.quality.cities import find_ambiguous_city_names
from skyledger.quality.documents import conform_types, profile_schema
from skyledger.quality.readings import validate
from skyledger.quality.replies import quarantine_replies, read_feeds
from skyledger.reports.dashboards import compute_temperature_percentiles
from skyledger.sources.datasets import read_dataset
from tests.comparing import get_physical_plan, rows_of
from tests.samples import (
    START,
    make_forecast,
    to_utc_datetime,
    make_reading,
    make_reply,
    table,
    write_tables,
)


def test_passed_and_quarantined_rows_are_exactly_the_input(
    spark, awkward_dir, tmp_path
):
    raw_df = read_dataset(spark, awkward_dir, "raw_readings")
    result = validate(raw_df, str(tmp_path))
    quarantined_df = result.quarantine.read()

    assert rows_of(
        result.passed.read().union(quarantined_df.drop("failed_rules"))
    ) == rows_of(raw_df)
    failed_rules = ",".join(
        rules for (rules,) in rows_of(quarantined_df, "failed_rules")
    ).split(",")
    assert result.rows_per_rule == Counter(failed_rules)


def test_quarantine_preserves_reply_bodies_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    feeds = read_feeds(spark, awkward_dir)
    quarantine_replies(feeds, str(tmp_path))
    result = quarantine_replies(feeds, str(tmp_path))

    rejected_rows = rows_of(result.rejects.read(), "feed", "reply_id", "body")
    input_rows = set(rows_of(union_feeds(feeds), "feed", "reply_id", "body"))
    assert set(rejected_rows) < input_rows
    assert result.rejected == Counter(feed for feed, _, _ in rejected_rows)
    assert result.accepted == Counter(
        feed for feed, _, _ in input_rows - set(rejected_rows)
    )


def test_name_normalization_only_affects_case_accents_and_surrounding_spaces(spark):
    names = [(1, "São José"), (1, "São José"), (2, " sao jose "), (3, "Sao Jose\t")]
    names += [(4, "Ёлки"), (5, "елки"), (6, "𐐎a"), (6, "𐐶A")]
    names += [(7, "Lone"), (7, "Lone"), (None, "lone")]
    raw_df = table(
        spark,
        "raw_readings",
        [make_reading(city, START, name=name) for city, name in names],
    )
    history = [make_forecast("Twin", "2023-11-01", city_id=city) for city in (8, 9)]
    history += [make_forecast(None, "2023-11-01", city_id=7)]

    assert rows_of(
        find_ambiguous_city_names(table(spark, "forecast_history", history), raw_df)
    ) == [
        ("SAO JOSE", 2, 3, 1, " sao jose "),
        ("TWIN", 2, 1, 8, "Twin"),
        ("ЕЛКИ", 2, 2, 4, "Ёлки"),
        ("𐐎A", 1, 2, 6, "𐐎a"),
    ]


def test_profile_schema_infers_types_from_json_syntax_at_any_depth(spark):
    large_integer = "9" * 40
    nested_array = "[" * 400 + "]" * 400
    body = f'{{"\\u0061": [1, 1.0, [1e2]], "a": null, "A": {large_integer}, "d": {nested_array}}}'
    replies_df = table(
        spark,
        "current_replies",
        [make_reply(1, body)] * 2 + [make_reply(2, '{"n": NaN}')],
    )
    actual = rows_of(
        profile_schema(replies_df.withColumn("feed", lit("current"))), "path", "kind"
    )

    assert actual[:7] == [
        ("A", "integer"),
        ("a", "array"),
        ("a", "null"),
        ("a[]", "array"),
        ("a[]", "fraction"),
        ("a[]", "integer"),
        ("a[][]", "fraction"),
    ]
    assert actual[7:] == [("d" + "[]" * depth, "array") for depth in range(400)]


def test_profile_schema_handles_json_syntax_inside_keys_and_strings(spark):
    body = (
        r'{"k7\"{": "x\": [1", "": {"-2.5": [true, -0, -1E-3, "", {}]}, "\\": "null"}'
    )
    replies_df = table(
        spark, "current_replies", [make_reply(1, body), make_reply(2, " {} ")]
    )
    profile_df = profile_schema(replies_df.withColumn("feed", lit("current")))
    elements = [
        (".-2.5[]", kind)
        for kind in ("boolean", "fraction", "integer", "object", "string")
    ]
    fields = [("", "object"), (".-2.5", "array"), ("\\", "string"), ('k7"{', "string")]
    assert rows_of(profile_df, "path", "kind") == sorted(fields + elements)
    assert "Python" not in get_physical_plan(profile_df)


def test_profile_schema_infers_all_types_in_one_regex_pass(spark):
    # Synthetic bodies; only the first is a valid JSON object.
    body = '\n{"s" : [" 11", "11", "1.1", "{"], "i": [11, -0], "f": [1E+5, 11.0], "\\u0000": null}'
    bodies = [body, None, "", "[1]", '{"i": 01}']
    replies_df = table(
        spark, "current_replies", [make_reply(n, text) for n, text in enumerate(bodies)]
    )
    profile_df = profile_schema(
        replies_df.localCheckpoint().withColumn("feed", lit("current"))
    )

    scalars = [
        ("\0", "null"),
        ("f[]", "fraction"),
        ("i[]", "integer"),
        ("s[]", "string"),
    ]
    assert rows_of(profile_df, "path", "kind") == sorted(
        scalars + [(key, "array") for key in "fis"]
    )
    assert get_physical_plan(profile_df).count("regexp_") == 1


def test_profile_schema_counts_each_reply_once_per_path_and_type(spark):
    # Synthetic replies: some share an id but have different bodies, and some have a null key.
    bodies = [
        '{"a":1,"b":""}',
        '{"b": "", "a": 2}',
        {"a": 3, "b": "long " * 1000},
        {"a": 4},
    ]
    rows = [make_reply(1, body) for body in bodies * 2] + [make_reply(2, bodies[2])]
    rows += [
        make_reply(3, body) | {"reply_id": None, "fetched_at": None}
        for body in bodies[:2]
    ]
    replies_df = table(spark, "current_replies", rows).withColumn(
        "feed", lit("current")
    )

    profile_df = profile_schema(replies_df).select(
        "path",
        "kind",
        "documents",
        unix_seconds("first_seen"),
        unix_seconds("last_seen"),
    )
    time_range = START + 60, START + 120
    assert rows_of(profile_df) == [
        ("a", "integer", 4, *time_range),
        ("b", "string", 3, *time_range),
    ]
    assert profile_schema(replies_df.limit(0)).isEmpty()


def test_conform_types_rejects_concatenated_objects_and_counts_lost_fields(spark):
    # Synthetic bodies crafted to mislead the parser.
    bodies = [
        '{"id":1},{"end_of_enclosed_text":"x"}',
        '{"id":1},{"end_of_enclosed_text":"."}]}',
    ]
    bodies += ['{"main":{"temp":{"a":1,"a":2},"humidity":5}}']
    replies_df = table(
        spark, "current_replies", [make_reply(n, body) for n, body in enumerate(bodies)]
    )
    actual = rows_of(
        conform_types(replies_df), "reply_id", "temp", "humidity", "lost_fields"
    )
    assert actual == [(2, None, 5, 1)]


def test_percentiles_are_input_values_within_rank_error_bounds(spark, data_root):
    history_df = read_dataset(spark, str(data_root / "sf0.01"), "forecast_history")
    temps = defaultdict(list)
    non_null_df = history_df.dropna(subset=["dt", "temp"])
    weekly_df = non_null_df.select("country", week_start(utc_date(col("dt"))), "temp")
    for country, week, temp in weekly_df.collect():
        temps[country, week].append(temp)

    percentiles = compute_temperature_percentiles(history_df).collect()

    assert len(percentiles) == len(temps)
    for country, week, size, *estimates in percentiles:
        values = np.array(temps[country, week])
        assert size == len(values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.002) * size + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * size - 1


def test_sketches_estimate_distinct_cities_per_seven_day_window_in_bounded_space(
    spark, tmp_path
):
    rng = np.random.default_rng(8)
    observations = [
        ("XA", day, int(city), city % 3 == 0)
        for day in (0, 1, 6, 7, 20)
        for city in rng.integers(0, 40_000, 12_000)
    ]
    observations += [(None, 0, 1, False), (None, 0, 1, False), (None, 7, 2, True)]
    rows = [
        make_reading(
            city,
            START + day * 86400,
            country=country,
            main="Rain" if is_rainy else None,
        )
        for country, day, city, is_rainy in observations
    ]
    sketches_df = build_city_sketches(table(spark, "raw_readings", rows))
    assert sketches_df.agg(F.max(length("reporting"))).first()[0] < 17_000

    windows = approx_rainy_cities(
        spark, write_tables(tmp_path, raw_readings=rows)
    ).collect()
    assert len(windows) == 7
    for country, end_date, reporting_count, rainy_count in windows:
        end_day = (end_date - to_utc_datetime(START).date()) // timedelta(days=1)
        cities = {
            (c, is_rainy)
            for code, day, c, is_rainy in observations
            if code == country and 0 <= end_day - day < 7
        }
        for estimate, exact in (
            (reporting_count, len(cities)),
            (rainy_count, sum(is_rainy for _, is_rainy in cities)),
        ):
            assert abs(estimate - exact) <= 0.03 * exact
