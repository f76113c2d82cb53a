"""Tests for legacy forecast history migration: idempotency, duplicate preservation and validation."""

import pytest
from pyspark.sql.functions import col

from skyledger.plans.collection import append_forecast_history
from skyledger.plans.migration import (
    MigrationMismatchError,
    migrate_forecast_history,
    migrate_history,
)
from skyledger.schemas import COLLECTED_FORECAST_COLUMNS
from skyledger.sources.history_table import ForecastHistory
from skyledger.sql_checks import load_sql
from tests.comparing import assert_matches_sql, rows_of
from tests.samples import make_forecast, table, write_tables

FORECAST_ROW = make_forecast("Alfa", "2023-11-05 00:00:00", temp=1.5)


def test_restart_completes_migration_and_preserves_existing_rows(
    spark, awkward_dir, tmp_path
):
    path = tmp_path / "history"
    migrate_forecast_history(spark, awkward_dir, str(path))
    for file in sorted(path.glob("*/part-*"))[::3]:
        file.unlink()

    migrated_df = migrate_forecast_history(spark, awkward_dir, str(path))

    assert_matches_sql(migrated_df, load_sql()["migrate_forecast_history"], awkward_dir)
    assert spark.read.orc(str(path)).columns[:33] == list(COLLECTED_FORECAST_COLUMNS)


def test_migration_appends_only_missing_duplicates(spark, tmp_path):
    def migrate(copies):
        legacy_df = table(
            spark,
            "forecast_history",
            [FORECAST_ROW] * copies + [FORECAST_ROW | {"dt": None}],
        )
        return rows_of(migrate_history(legacy_df, str(tmp_path)).read(), "temp")

    assert [len(migrate(copies)) for copies in (1, 3, 3)] == [2, 4, 4]
    with pytest.raises(MigrationMismatchError, match="rows that the old table lacks"):
        migrate(2)


def test_migration_detects_swapped_columns(spark, tmp_path, monkeypatch):
    swapped_columns = {"temp": col("temp_max"), "temp_max": col("temp")}
    monkeypatch.setattr(
        ForecastHistory, "_encode", lambda _, df: df.withColumns(swapped_columns)
    )
    with pytest.raises(MigrationMismatchError, match="differ on 2023-11-05"):
        migrate_history(table(spark, "forecast_history", [FORECAST_ROW]), str(tmp_path))


def test_legacy_table_is_rejected_as_target(spark, tmp_path):
    data_dir = write_tables(tmp_path, forecast_history=[FORECAST_ROW])
    with pytest.raises(ValueError, match="holds something other"):
        migrate_forecast_history(
            spark, data_dir, f"{data_dir}/forecast_history.parquet"
        )
    inputs = (table(spark, name, []) for name in ("locations", "forecast_replies"))
    with pytest.raises(ValueError, match="migrate an old one"):
        append_forecast_history(*inputs, f"{data_dir}/forecast_history.parquet")
