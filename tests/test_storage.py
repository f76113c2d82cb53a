"""Tests for table storage: atomic replacement, idempotent appends, schema evolution and the shared folder."""

import shutil
from datetime import date
from types import SimpleNamespace

import pytest

from skyledger.runtime import get_shared_folder, new_work_path
from skyledger.sources import files
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import (
    DailyLog,
    SchemaConflict,
    append_with_schema_evolution,
    read_with_schema_evolution,
)
from tests.comparing import rows_of
from tests.samples import table
from tests.stopping import stopped_at

SCHEMA = "id INT, date DATE"
MONDAY, TUESDAY, WEDNESDAY = (date(2023, 11, day) for day in (6, 7, 8))


def create_dated_df(spark, *rows):
    return table(spark, SCHEMA, [{"id": key, "date": day} for key, day in rows])


def test_reading_unwritten_table_requires_declared_schema(spark, tmp_path):
    assert SnapshotTable(spark, str(tmp_path), SCHEMA).read().columns == ["id", "date"]
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path)).read()


def test_interrupted_replace_preserves_previous_snapshot_and_deletes_nothing(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not the table's")
    snapshot_table = SnapshotTable(spark, str(tmp_path)).replace(
        create_dated_df(spark, (1, MONDAY))
    )
    old_snapshot_df = snapshot_table.read()
    with stopped_at(files, "create_text"):
        snapshot_table.replace(create_dated_df(spark, (2, MONDAY)))
    assert rows_of(snapshot_table.read()) == [(1, MONDAY)]

    snapshot_table.replace(create_dated_df(spark, (3, MONDAY)))
    assert rows_of(snapshot_table.read()) == [(3, MONDAY)]
    assert rows_of(old_snapshot_df) == [(1, MONDAY)]
    assert len(snapshot_table.superseded_folders()) == 2
    assert (tmp_path / "notes.txt").exists()


def test_replace_days_does_not_rewrite_other_partitions(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), day_column="date")
    snapshot_table.replace(
        create_dated_df(spark, (1, MONDAY), (2, TUESDAY), (3, WEDNESDAY))
    )
    monday_files = snapshot_table.read([MONDAY]).inputFiles()

    snapshot_table.replace_days(
        create_dated_df(spark, (4, TUESDAY)), [TUESDAY, WEDNESDAY]
    )

    assert rows_of(SnapshotTable(spark, str(tmp_path)).read()) == [
        (1, MONDAY),
        (4, TUESDAY),
    ]
    assert snapshot_table.days() == [MONDAY, TUESDAY]
    assert snapshot_table.read([MONDAY]).inputFiles() == monday_files
    assert [name[-10:] for name in snapshot_table.superseded_folders()] == [
        str(TUESDAY),
        str(WEDNESDAY),
    ]
    with pytest.raises(SchemaConflict):
        snapshot_table.replace_days(table(spark, "id STRING, date DATE", []), [TUESDAY])
    with pytest.raises(ValueError, match="outside the days"):
        snapshot_table.replace_days(create_dated_df(spark, (5, MONDAY)), [TUESDAY])


def test_register_points_catalog_table_at_latest_snapshot(spark, tmp_path):
    spark.sql(
        f"CREATE TABLE stored_days ({SCHEMA}) USING parquet LOCATION '{tmp_path}/gone'"
    )
    snapshot_table = SnapshotTable(spark, str(tmp_path / "it's here"))
    for key in (1, 2):
        snapshot_table.replace(create_dated_df(spark, (key, MONDAY))).register(
            "stored_days"
        )
        assert rows_of(spark.sql("SELECT id FROM stored_days")) == [(key,)]


def test_register_rejects_existing_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("managed_days")
    snapshot_table = SnapshotTable(spark, str(tmp_path)).replace(
        create_dated_df(spark, (1, MONDAY))
    )
    with pytest.raises(ValueError, match="not an external table"):
        snapshot_table.register("managed_days")


def test_version_cannot_be_committed_twice(spark, tmp_path):
    files.create_text(spark, f"{tmp_path}/1.json", "é")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{tmp_path}/1.json", "other")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "é"


def test_append_missing_completes_partial_write_idempotently(spark, tmp_path):
    rows = [(None, MONDAY), (1, MONDAY), (2, TUESDAY)]
    log = DailyLog(spark, str(tmp_path), SCHEMA, "date")
    log.append(create_dated_df(spark, rows[0]))
    for _ in range(2):
        log.append_missing(create_dated_df(spark, *rows), ["id"])
    assert rows_of(log.read()) == rows
    assert rows_of(log.read([TUESDAY, WEDNESDAY])) == [(2, TUESDAY)]


def test_orphaned_task_output_from_killed_append_is_not_committed(spark, tmp_path):
    df = create_dated_df(spark, (1, MONDAY))
    DailyLog(spark, str(tmp_path / "killed"), SCHEMA, "date").append(df)
    orphaned_task_dir = tmp_path / "log/_temporary/0/task_202311060000_0001_m_000000"
    shutil.copytree(tmp_path / "killed", orphaned_task_dir)

    log = DailyLog(spark, str(tmp_path / "log"), SCHEMA, "date")
    log.append_missing(df, ["id"])

    assert rows_of(log.read()) == [(1, MONDAY)]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    path = str(tmp_path)
    append_with_schema_evolution(table(spark, "id INT", [{"id": 1}]), path)
    old_files = set(read_with_schema_evolution(spark, path).inputFiles())
    append_with_schema_evolution(
        table(spark, "id INT, gust DOUBLE", [{"id": 2, "gust": 9.5}]), path
    )
    with pytest.raises(SchemaConflict, match="GUST is double in the table but string"):
        append_with_schema_evolution(
            table(spark, "id INT, GUST STRING", [{"id": 3}]), path
        )

    assert rows_of(read_with_schema_evolution(spark, path)) == [(1, None), (2, 9.5)]
    assert old_files < set(read_with_schema_evolution(spark, path).inputFiles())


def test_work_paths_are_unique_and_under_shared_folder(spark):
    first = new_work_path(spark, "job")
    second = new_work_path(spark, "job")
    assert first != second and first.startswith(get_shared_folder(spark))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
