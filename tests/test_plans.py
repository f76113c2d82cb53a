"""Tests for physical plan properties that matter at scale but are not visible in small results."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from skyledger.catalog import QUERIES
from skyledger.functions.times import Period
from skyledger.operators.joins import join_lookup
from skyledger.operators.replies import (
    CURRENT_FEED,
    parse_valid_documents,
    deduplicate_replies,
)
from skyledger.plans.collection import append_forecast_history
from skyledger.plans.layers import load_trusted
from skyledger.sources.datasets import read_dataset
from tests.comparing import get_physical_plan, rows_of
from tests.samples import START, make_locations, make_reply, table


@pytest.fixture
def plan(spark, settings, awkward_dir):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    return lambda name: get_physical_plan(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("hottest_and_coldest_city", "LessThan(dt,", "name dt temp"),
        (
            "mean_temperature_extremes",
            "GreaterThanOrEqual(dt,",
            "name dt temp_max temp_min",
        ),
        ("daily_mean_humidity", "LessThan(dt_txt,2023-11-07)", "name dt_txt humidity"),
        ("rain_frequency", "EqualTo(main,Rain)", "name dt main"),
        ("city_temperature_range", "LessThan(dt,", "city_id name dt temp_max temp_min"),
        ("temperature_trend", "LessThan(dt,", "temp dt id"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(plan, name, pushed, columns):
    scans = re.findall(r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan(name))
    assert scans
    for filters, fields in scans:
        assert pushed in filters
        assert re.findall(r"(\w+):", fields) == columns.split()


@pytest.mark.parametrize(
    "name", ["hottest_and_coldest_city", "temperature_variation_extremes"]
)
def test_min_and_max_use_single_scan_without_join(plan, name):
    physical_plan = plan(name)
    assert physical_plan.count("FileScan") == 1 and "Join" not in physical_plan


@pytest.mark.parametrize("name", ["rain_frequency", "approx_most_polled_cities"])
def test_city_table_referenced_twice_reuses_exchange(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir)
    result.collect()
    assert "ReusedExchange" in get_physical_plan(result)


def test_report_prunes_history_partitions_outside_period(spark, tmp_path):
    timestamps = (START, START + 5 * 86400, None)
    slots = [{"dt": dt, "main": {"temp": 20}, "weather": [{}]} for dt in timestamps]
    replies = table(
        spark,
        "forecast_replies",
        [make_reply(1, {"city": {"name": "A"}, "list": slots})],
    )
    history_path = tmp_path / "forecast_history.parquet"
    append_forecast_history(
        table(spark, "locations", make_locations(1)), replies, str(history_path)
    )
    next(history_path.glob("slot_day=2023-11-06/part-*")).write_text(
        "made unreadable on purpose"
    )

    period = Period(date(2023, 11, 1), date(2023, 11, 6))
    report = QUERIES["hottest_and_coldest_city"](spark, str(tmp_path), period)
    assert rows_of(report) == [("A", 20.0, "A", 20.0)]


def test_leaderboard_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("daily_leaderboard"))


def test_forecast_revisions_use_at_most_one_buffering_operator_per_stage(plan):
    stages = plan("forecast_revisions").split("Exchange")
    buffering_operators = [
        re.findall(r"- (Sort|\w*HashAggregate)\b", stage) for stage in stages
    ]
    assert max(map(len, buffering_operators)) == 1


def test_json_body_is_parsed_once_despite_downstream_filters(spark, awkward_dir):
    documents = parse_valid_documents(
        read_dataset(spark, awkward_dir, CURRENT_FEED.dataset), CURRENT_FEED
    )
    physical_plan = get_physical_plan(
        documents.filter("id > 0 AND dt > 0").select("name", "main.temp")
    )
    assert physical_plan.count("from_json") == 1


@pytest.mark.parametrize("bitmap_words", [1, 1 << 21])
def test_deduplicates_by_id_without_losing_replies_to_bitmap_collisions(
    spark, tmp_path, bitmap_words
):
    unique_replies = [
        make_reply(n, None if n % 7 == 0 else f"body {n}") for n in range(500)
    ]
    replies_df = table(
        spark,
        "current_replies",
        [*unique_replies, *unique_replies[::10], *[unique_replies[3]] * 300],
    )
    replies_df.write.parquet(f"{tmp_path}/replies")
    deduplicated_df = deduplicate_replies(
        spark.read.parquet(f"{tmp_path}/replies"), bitmap_words
    )
    assert rows_of(deduplicated_df) == rows_of(
        table(spark, "current_replies", unique_replies)
    )
    assert "ReadSchema: struct<reply_id:bigint>" in get_physical_plan(deduplicated_df)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000).alias("key")
    skewed_df = spark.range(200_000, numPartitions=8).select(
        key, F.hash("id").alias("value")
    )
    max_per_key = skewed_df.groupBy("key").agg(F.max("value").alias("top"))
    below_max_counts = (
        join_lookup(skewed_df, max_per_key, ["key"])
        .filter("value < top")
        .groupBy("key")
        .count()
    )

    assert len(below_max_counts.collect()) == 501
    assert "skew=true" in get_physical_plan(below_max_counts)


def test_trusted_load_splits_large_partitions_and_coalesces_small_ones(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    dt = when(col("id") % 1000 == 0, 0).otherwise(86400 + col("id") % 86400).alias("dt")
    spark.range(200_000, numPartitions=8).select("id", dt).write.parquet(
        f"{tmp_path}/raw"
    )

    load_trusted(spark, f"{tmp_path}/raw", f"{tmp_path}/trusted")

    file_counts = Counter(
        file.parents[1].name for file in tmp_path.glob("trusted/*/load=0/part-*")
    )
    assert file_counts["date=1970-01-01"] == 1 < file_counts["date=1970-01-02"]


def test_join_lookup_matches_null_keys_and_mixed_integer_types(spark):
    df = spark.sql("SELECT * FROM VALUES (1L), (2L), (NULL) AS rows(key)")
    lookup_df = spark.sql(
        "SELECT * FROM VALUES (1, 'one'), (NULL, 'none') AS names(key, name)"
    )
    assert rows_of(join_lookup(df, lookup_df, ["key"], "left")) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]
