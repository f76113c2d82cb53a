"""Tests for the star schema: stable surrogate keys, upserts, and repeated or interrupted loads."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from skyledger.plans import warehouse
from skyledger.plans.warehouse import (
    ReferentialIntegrityError,
    Warehouse,
    load_warehouse_tables,
)
from skyledger.sql_checks import load_sql
from tests.comparing import assert_matches_sql, rows_of
from tests.samples import START, to_utc_datetime, make_reading, table
from tests.stopping import stopped_at

LATER_TIMESTAMP = to_utc_datetime("2023-11-10")


def test_facts_match_reference_sql_and_surrogate_keys_are_one_to_one(
    spark, awkward_dir
):
    warehouse_df = load_warehouse_tables(spark, awkward_dir)
    facts_df = warehouse_df.drop("city_key", "condition_key")
    assert_matches_sql(facts_df, load_sql()["warehouse_facts"], awkward_dir)
    for columns in (
        "city_key id name country",
        "condition_key weather_id main description",
    ):
        pairs = {
            (key, tuple(member))
            for key, *member in rows_of(warehouse_df, *columns.split())
        }
        keys, members = map(set, zip(*pairs))
        assert len(keys) == len(members) == len(pairs) and None not in keys


def test_upsert_replaces_fact_and_bridge_rows_despite_interruptions_and_replays(
    spark, tmp_path
):
    initial_batch = [
        make_reading(1, START, 30.0, name="Alfa", main="Rain", humidity=90),
        make_reading(1, START + 86400, 5.0, name="Alfa", main="Rain"),
        make_reading(None, START),
        make_reading(2, None),
    ]
    revised_batch = [
        make_reading(
            1, START, 10.0, name="alfa", main="Mist", loaded_at=LATER_TIMESTAMP
        ),
        make_reading(1, START, 11.0, description="Mist", loaded_at=LATER_TIMESTAMP),
    ]
    initial_batch, revised_batch = (
        table(spark, "raw_readings", rows * 2)
        for rows in (initial_batch, revised_batch)
    )
    star_schema = Warehouse(spark, str(tmp_path), "star").load(initial_batch)
    initial_cities = rows_of(star_schema.tables["cities"].read())
    unaffected_files = (
        star_schema.tables["readings"].read([date(2023, 11, 2)]).inputFiles()
    )
    with stopped_at(star_schema.tables["reading_conditions"], "replace_days"):
        star_schema.load(revised_batch)
    star_schema.load(revised_batch)
    assert (
        star_schema.tables["readings"].read([date(2023, 11, 2)]).inputFiles()
        == unaffected_files
    )
    star_schema.load(initial_batch).register()

    session = spark.newSession()
    joined_df = session.sql("""
        SELECT weekday, name, main, description, humidity, temp, weight
        FROM star_readings JOIN star_reading_conditions USING (id, dt, date)
        JOIN star_conditions USING (condition_key) JOIN star_cities USING (city_key)
        JOIN star_dates USING (date)
    """)
    assert rows_of(joined_df) == [
        (3, "alfa", None, "Mist", None, 11.0, 0.5),
        (3, "alfa", "Mist", None, None, 11.0, 0.5),
        (4, "Alfa", "Rain", None, None, 5.0, 1.0),
    ]
    assert set(initial_cities) < set(rows_of(session.table("star_cities")))
    assert rows_of(session.table("star_rejects"), "reason") == [
        ("no_id",),
        ("no_time",),
    ]


def test_surrogate_key_collision_fails_before_publishing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "member_key", lambda _: lit(7).cast("bigint"))
    star_schema = Warehouse(spark, str(tmp_path))
    with pytest.raises(
        ReferentialIntegrityError, match="city_key 7 has 2 dimension rows"
    ):
        star_schema.load(
            table(
                spark, "raw_readings", [make_reading(1, START), make_reading(2, START)]
            )
        )
    assert [
        name
        for name, snapshot_table in star_schema.tables.items()
        if snapshot_table.version().folders
    ] == []
