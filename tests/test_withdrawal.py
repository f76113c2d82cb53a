"""Tests for migrating a legacy raw table and rolling back a bad load across lakehouse layers."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans.lakehouse import Lakehouse
from skyledger.plans.layers import (
    load_trusted,
    read_trusted,
    read_corrupt_records,
    start_raw_load,
)
from skyledger.plans.maintenance import compact
from skyledger.plans.withdrawal import LoadRollback
from skyledger.sources.datasets import read_dataset
from skyledger.sources.landing import land_raw_rows
from skyledger.sources.layer_tables import WithdrawnLoads
from tests.comparing import rows_of
from tests.samples import (
    START,
    make_document,
    to_utc_datetime,
    make_locations,
    make_reading,
    make_reply,
    table,
)
from tests.stopping import stopped_at

SECONDS_PER_DAY = 86400


def test_migration_preserves_all_values_and_load_times(spark, awkward_dir, tmp_path):
    raw_df = read_dataset(spark, awkward_dir, "raw_readings")
    lakehouse = Lakehouse(spark, str(tmp_path)).adopt(raw_df).adopt(raw_df)
    assert sorted(map(repr, lakehouse.raw().collect())) == sorted(
        map(repr, raw_df.collect())
    )
    with pytest.raises(ValueError, match="has no load 12"):
        LoadRollback(lakehouse, [12]).run()


def create_lakehouse_with_landed_loads(spark, root, last_temp):
    """Create a lakehouse with two unprocessed loads in the landing zone: three rows, then two."""
    later_load_fields = {"loaded_at": to_utc_datetime("2023-11-18")}
    rows = [
        make_reading(1, START),
        make_reading(1, START),
        make_reading(None, None, None),
    ]
    rows += [
        make_reading(2, START, **later_load_fields),
        make_reading(3, START, last_temp, **later_load_fields),
    ]
    lakehouse = Lakehouse(spark, str(root))
    land_raw_rows(table(spark, "raw_readings", rows), lakehouse.landing_path)
    return lakehouse


@pytest.mark.parametrize("replayed", [False, True])
def test_interrupted_migration_still_quarantines_corrupt_records(
    spark, tmp_path, replayed
):
    lakehouse = create_lakehouse_with_landed_loads(spark, tmp_path, float("inf"))
    with stopped_at(StreamingQuery, "awaitTermination", after=True):
        lakehouse.run(layer="raw")
    if replayed:
        for commit_file in list(tmp_path.glob("raw/_progress/commits/*")):
            commit_file.unlink()
    lakehouse.run(layer="raw")

    assert lakehouse.raw().count() == 4
    assert rows_of(read_corrupt_records(spark, lakehouse.raw_path), "reason") == [
        ("mistyped",)
    ]


def test_rollback_computes_before_and_after_counts_in_one_scan_per_layer(
    spark, tmp_path
):
    rows = [make_reading(1, START)] * 2 + [make_reading(None, None, None)]
    rows += [row | {"loaded_at": to_utc_datetime("2023-11-18")} for row in rows[1:]]
    lakehouse = Lakehouse(spark, str(tmp_path)).adopt(
        table(spark, "raw_readings", rows)
    )
    raw_table = lakehouse.raw_table
    first_load, second_load = raw_table.load_times()

    steps = [
        ([], (5, 5), (1, 1)),
        ([second_load], (5, 3), (1, 1)),
        ([first_load, second_load], (3, 0), (1, 0)),
    ]
    for load_times, raw_counts, refined_counts in steps:
        with (
            patch.object(raw_table, "loads", wraps=raw_table.loads) as raw_scan,
            patch.object(lakehouse, "trusted", wraps=lakehouse.trusted) as trusted_scan,
        ):
            counts = LoadRollback(lakehouse, load_times).run()
        assert counts == {
            "raw": raw_counts,
            "trusted": raw_counts,
            "refined": refined_counts,
        }
        assert lakehouse.raw().count() == lakehouse.trusted().count() == raw_counts[1]
        assert raw_scan.call_count == trusted_scan.call_count == 1


def test_interrupted_rollback_resumes_and_later_loads_exclude_rolled_back_rows(
    spark, tmp_path
):
    def make_load_df(load_date, *readings):
        common_fields = {"name": "City 1", "loaded_at": to_utc_datetime(load_date)}
        return table(
            spark,
            "raw_readings",
            [make_reading(1, *values, **common_fields) for values in readings],
        )

    valid_df = make_load_df("2023-11-05", (START, 10.0), (START + SECONDS_PER_DAY, 7.0))
    bad_df = make_load_df(
        "2023-11-18",
        (START, 10.0),
        (START, 70.0),
        (START + 2 * SECONDS_PER_DAY, 1.0),
        (None, 2.0),
    )
    lakehouse = Lakehouse(spark, str(tmp_path), "orc").adopt(valid_df.union(bad_df))
    compact(lakehouse.raw_table)
    unaffected_files = [
        file for file in lakehouse.refined().inputFiles() if "2023-11-02" in file
    ]
    rollback = LoadRollback(
        lakehouse, lakehouse.raw_table.load_times(date(2023, 11, 18))
    )
    with stopped_at(WithdrawnLoads, "record", after=True):
        rollback.run()

    for _ in range(2):
        assert rollback.run() == {"raw": (6, 2), "trusted": (6, 2), "refined": (3, 2)}
        metrics = [row[2:] for row in rows_of(rollback.changes())]
        assert metrics == [(3, 30.0, 1, 10.0), (1, 7.0, 1, 7.0), (1, 1.0, 0, None)]
    assert rows_of(rollback.quarantine.read()) == rows_of(bad_df)
    assert unaffected_files and set(unaffected_files) < set(
        lakehouse.refined().inputFiles()
    )

    # Simulate a retention job deleting the rolled-back files; nothing should depend on them.
    for path in (lakehouse.raw_path, lakehouse.trusted_path):
        for folder in WithdrawnLoads(spark, path).folders():
            for file in Path(folder).glob("part-*"):
                file.unlink()
    responses_df = table(
        spark, "current_replies", [make_reply(1, make_document(temp=20))]
    )
    lakehouse.run(table(spark, "locations", make_locations(1)), responses_df)
    assert rows_of(lakehouse.raw(), "copies", "temp") == [
        (1, 7.0),
        (1, 10.0),
        (1, 20.0),
    ]
    assert rows_of(lakehouse.refined(), "row_count", "daily_avg_temp") == [
        (1, 7.0),
        (2, 15.0),
    ]
    load_trusted(spark, lakehouse.raw_path, f"{tmp_path}/rebuilt", file_format="orc")
    for trusted_df in (
        lakehouse.trusted(),
        read_trusted(spark, f"{tmp_path}/rebuilt", None, "orc"),
    ):
        assert rows_of(trusted_df, "temp") == [(7.0,), (10.0,), (20.0,)]
