"""Tests for compaction, JSON export, upserts and incremental refreshes."""

import json
from datetime import date

from pyspark.sql import functions as F

from skyledger.plans import maintenance
from skyledger.plans.revisions import DailySummary, ReadingTable
from skyledger.schemas import RAW_COLUMNS
from skyledger.sources import files
from skyledger.sources.datasets import read_dataset
from skyledger.sources.snapshots import SnapshotTable
from tests.comparing import rows_of
from tests.samples import START, make_document, make_payload, make_reading, table
from tests.stopping import stopped_at


def test_compaction_preserves_total_count_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    raw_df = read_dataset(spark, awkward_dir, "raw_readings")
    snapshot_table = SnapshotTable(spark, str(tmp_path)).replace(raw_df)
    with stopped_at(files, "create_text"):
        maintenance.compact(snapshot_table)
    assert snapshot_table.read().count() == raw_df.count()

    compacted_df = maintenance.compact(snapshot_table).read()
    assert (
        compacted_df.count()
        < raw_df.count()
        == compacted_df.agg(F.sum("copies")).first()[0]
    )
    assert rows_of(maintenance.compact(snapshot_table).read()) == rows_of(compacted_df)


def test_export_round_trips_all_values_and_overwrites_previous_export(
    spark, awkward_dir, tmp_path
):
    edge_case_rows = [
        make_reading(
            2**63 - 1, 0, 0.1 + 0.2, name='"a"\r\n\\ é 𐐎 ', description="", lat=1e-300
        ),
        make_reading(None, None, None),
    ]
    raw_df = read_dataset(spark, awkward_dir, "raw_readings").union(
        table(spark, "raw_readings", edge_case_rows)
    )
    maintenance.export_json(raw_df.limit(3), str(tmp_path))

    exported_df = maintenance.read_export(
        maintenance.export_json(raw_df, str(tmp_path))
    )

    assert rows_of(exported_df, *RAW_COLUMNS) == rows_of(raw_df, *RAW_COLUMNS)
    for row in exported_df.collect():
        assert json.loads(row["document"]) == {
            c: row[c] for c in RAW_COLUMNS if row[c] is not None
        }


def test_merge_reports_actions_per_batch_and_is_idempotent(spark, tmp_path):
    next_day = START + 86400
    raw_rows = [
        make_reading(city_id, START, 20.5, humidity=80) for city_id in (1, 2, 3)
    ] + [make_reading(4, next_day)]
    batch = [
        make_payload(1, make_document(1)),
        make_payload(2, make_document(2, temp=None)),
        make_payload(3, make_document(5)),
    ]
    batch = table(spark, "landed_payloads", batch)
    readings = ReadingTable(spark, str(tmp_path)).rebuild(
        table(spark, "raw_readings", raw_rows)
    )
    unaffected_files = readings.table.read([date(2023, 11, 2)]).inputFiles()
    with stopped_at(files, "create_text"):
        readings.merge(batch)

    merged_rows = rows_of(readings.merge(batch).read(), "id", "temp", "action")
    assert merged_rows == [
        (1, 20.5, "confirmed"),
        (2, None, "updated"),
        (3, 20.5, "kept"),
        (4, 20.0, "kept"),
        (5, 20.5, "inserted"),
    ]
    assert rows_of(readings.merge(batch).read(), "id", "temp") == [
        row[:2] for row in merged_rows
    ]
    assert readings.table.read([date(2023, 11, 2)]).inputFiles() == unaffected_files

    readings.merge(
        table(spark, "landed_payloads", [make_payload(4, make_document(4, next_day))])
    )
    assert rows_of(readings.read().filter("action <> 'kept'"), "id", "action") == [
        (4, "updated")
    ]


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    old_rows = [
        make_reading(1, START, 10.0),
        make_reading(2, START, 5.0),
        make_reading(1, START + 86400, 7.0),
    ]
    new_rows = [
        make_reading(1, START, 12.0),
        make_reading(1, START + 60, 14.0),
        make_reading(None, START + 86400),
    ]
    raw_df = table(spark, "raw_readings", old_rows + new_rows)
    batch_df = table(spark, "raw_readings", new_rows)
    summary = DailySummary(spark, str(tmp_path)).rebuild(
        table(spark, "raw_readings", old_rows)
    )
    unaffected_files = summary.table.read([date(2023, 11, 2)]).inputFiles()
    with stopped_at(files, "create_text"):
        summary.refresh(raw_df, batch_df)

    for _ in range(2):
        refreshed_df = summary.refresh(raw_df, batch_df).read()
        assert rows_of(refreshed_df, "id", "readings", "mean_temp", "refreshed") == [
            (1, 1, 7.0, False),
            (1, 2, 13.0, True),
            (2, 1, 5.0, False),
        ]
    assert summary.table.read([date(2023, 11, 2)]).inputFiles() == unaffected_files
