"""In-process CLI tests against small tables."""

import json
from pathlib import Path
from time import time

import pytest

from skyledger.catalog import QUERIES
from skyledger.cli import ACCESS_KEY_VARIABLE, main
from skyledger.plans.lakehouse import Lakehouse
from skyledger.plans.layers import read_quarantined
from skyledger.sources import service
from skyledger.sources.snapshots import SnapshotTable
from tests.comparing import rows_of
from tests.samples import (
    START,
    make_document,
    make_forecast,
    to_utc_datetime,
    make_reading,
    make_reply,
    write_tables,
)


def run(command):
    main(command.split())


@pytest.fixture
def locations(tmp_path):
    file = tmp_path / "locations.csv"
    file.write_text(
        "location_id,city,state_code,country_code,units,lang\n1,alfa,,XA,metric,pt\n"
    )
    return file


def test_layers_run_together_or_individually(spark, tmp_path, locations):
    write_tables(
        tmp_path,
        current_replies=[
            make_reply(1, make_document()),
            make_reply(2, make_document(), location=9),
        ],
    )
    source_args = (
        f"--locations {locations} --replies {tmp_path}/current_replies.parquet"
    )
    run(f"layers --root {tmp_path}/lake {source_args}")
    run(f"layers --root {tmp_path}/lake --layer trusted")
    refined = Lakehouse(spark, f"{tmp_path}/lake").refined()
    assert rows_of(refined, "city", "row_count") == [("City 1", 1)]

    run(f"load raw --source {tmp_path}/lake/landing --target {tmp_path}/elsewhere")
    assert rows_of(spark.read.parquet(f"{tmp_path}/elsewhere"), "id", "temp") == [
        (1, 20.5)
    ]


def test_reports_read_collected_forecast_history(spark, tmp_path, locations, capsys):
    slot = {
        "dt": START,
        "main": {"temp": 31.5},
        "rain": {"3h": 2.5},
        "weather": [{"main": "Rain"}],
    }
    body = {"city": {"id": 1, "name": "Alfa"}, "list": [slot]}
    write_tables(tmp_path, forecast_replies=[make_reply(1, body)])
    history_path = f"{tmp_path}/forecast_history.parquet"
    source_args = (
        f"--locations {locations} --replies {tmp_path}/forecast_replies.parquet"
    )

    run(f"collect forecast-history {source_args} --target {history_path}")
    run(
        f"refine --history {history_path} --period 2023-11-01..2023-11-02 --target {tmp_path}/refined"
    )
    run(f"query daily_outlook --data {tmp_path} --output {tmp_path}/outlook")

    assert "hottest|Alfa| 31.5" in capsys.readouterr().out
    assert rows_of(spark.read.parquet(f"{tmp_path}/outlook"), "city_id", "rain_mm") == [
        (1, 2.5)
    ]


def test_format_validate_and_add_columns_options_are_applied(
    spark, tmp_path, locations
):
    gust_document = make_document() | {"wind": {"gust": 9.5}}
    write_tables(
        tmp_path,
        current_replies=[
            make_reply(1, gust_document),
            make_reply(2, make_document(2, temp=-999)),
        ],
    )
    source_args = f"--locations {locations} --replies {tmp_path}/current_replies.parquet --format orc"
    run(f"layers --root {tmp_path}/lake {source_args} --validate --add-columns gust")
    run(f"collect daily-history {source_args} --target {tmp_path}/daily")
    run(f"compact --table {tmp_path}/lake/raw --format orc")
    run(
        f"load trusted --source {tmp_path}/lake/raw --target {tmp_path}/all --format orc"
    )

    assert rows_of(spark.read.orc(f"{tmp_path}/lake/trusted"), "id", "gust") == [
        (1, 9.5)
    ]
    quarantined = read_quarantined(spark, f"{tmp_path}/lake/trusted")
    assert rows_of(quarantined, "id", "failed_rules") == [(2, "temp_range")]
    assert [
        spark.read.orc(f"{tmp_path}/{name}").count() for name in ("daily", "all")
    ] == [2, 2]
    assert rows_of(Lakehouse(spark, f"{tmp_path}/lake", "orc").raw(), "copies") == [
        (1,),
        (1,),
    ]


@pytest.fixture
def live(monkeypatch, locations):
    """Return CLI options for a stubbed service with a fake URL and key. No requests are sent."""
    document = make_document()
    bodies = {
        "weather": document,
        "forecast": {"city": document, "list": [document | {"dt": int(time()) + 9000}]},
    }

    def fake_transport(request, timeout):
        return 200, json.dumps(bodies[request.partition("?")[0]])

    monkeypatch.setenv(ACCESS_KEY_VARIABLE, "made-up")
    monkeypatch.setattr(service, "HttpTransport", lambda *_: fake_transport)
    return f"--locations {locations} --service https://weather.invalid --connections 1"


def test_live_reports_fetch_directly_from_service(spark, tmp_path, live):
    for name in ("current_conditions", "upcoming_forecast"):
        run(
            f"report {name} {live} --replies {tmp_path}/fetched --target {tmp_path}/{name}"
        )
        assert rows_of(spark.table(name), "name", "temp", "main") == [
            ("City 1", 20.5, "Rain")
        ]


def test_answer_writes_both_tables_without_storing_access_key(spark, tmp_path, live):
    run(f"answer {live} --target {tmp_path}/now")
    for name in ("service_current", "service_forecast"):
        assert rows_of(spark.table(name), "name", "temp", "main") == [
            ("City 1", 20.5, "Rain")
        ]
    replies = spark.read.parquet(f"{tmp_path}/now/replies/*").collect()
    assert len(replies) == 2 and "made-up" not in str(replies)


def test_imported_table_supports_load_rollback_and_warehouse_build(
    spark, tmp_path, capsys
):
    bad_reading = make_reading(1, START, 99.0, loaded_at=to_utc_datetime("2023-11-18"))
    write_tables(tmp_path, raw_readings=[make_reading(1, START, 20.0), bad_reading])
    run(f"adopt --root {tmp_path}/lake --source {tmp_path}/raw_readings.parquet")
    run(f"withdraw --root {tmp_path}/lake --loaded-on 2023-11-18")
    assert "trusted: 2 rows before, 1 after" in capsys.readouterr().out

    run(f"superseded --table {tmp_path}/lake/trusted")
    superseded_path = f"{tmp_path}/lake/trusted/date=2023-11-01/load=1700265600000"
    assert capsys.readouterr().out.split() == [superseded_path]
    run(
        f"warehouse --source {tmp_path}/lake/raw --target {tmp_path}/star --since 2023-11-02"
    )
    assert rows_of(spark.table("warehouse_readings"), "id", "temp") == [(1, 20.0)]


def test_reports_use_file_format_of_migrated_history(spark, tmp_path, capsys):
    write_tables(
        tmp_path,
        forecast_history=[make_forecast("Alfa", "2023-11-05 00:00:00", main="Rain")],
    )
    history_path = f"{tmp_path}/forecast_history"
    run(
        f"migrate --source {history_path}.parquet --target {history_path}.orc --format orc"
    )
    run(f"query rain_frequency --data {tmp_path} --format orc")
    assert "Alfa" in capsys.readouterr().out
    assert all(
        file.endswith(".orc") for file in spark.table("rain_frequency").inputFiles()
    )


def test_collect_requests_only_due_locations(spark, tmp_path, locations, live):
    def collect(run_name):
        path_args = (
            f"--replies {tmp_path}/fetched/{run_name} --due-after {tmp_path}/fetched"
        )
        run(f"collect daily-history {live} {path_args} --target {tmp_path}/daily")
        return rows_of(spark.read.parquet(f"{tmp_path}/fetched/{run_name}"), "request")

    assert collect("first") == [("weather?q=alfa,XA&units=metric&lang=pt",)]
    locations.write_text(locations.read_text() + "2,beta,SP,XB,metric,en\n")
    assert collect("second") == [("weather?q=beta,SP,XB&units=metric&lang=en",)]
    assert spark.read.parquet(f"{tmp_path}/daily").count() == 2


def test_superseded_lists_only_unreferenced_directories(spark, tmp_path, capsys):
    with pytest.raises(FileNotFoundError):
        run(f"superseded --table {tmp_path}")
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    old_path = snapshot_table.replace(spark.range(1)).location()
    snapshot_table.replace(spark.range(2))

    run(f"superseded --table {tmp_path}")

    assert capsys.readouterr().out.split() == [old_path]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("query wind_rose --data x --days 3", "wind_rose takes no days"),
        ("query rain_frequency --data x --period 2023-11-02..2023-11-01", "--period"),
        ("layers --root x", "needs --locations"),
        ("layers --root x --locations x --replies x --service x", ACCESS_KEY_VARIABLE),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    command, complaint, capsys, monkeypatch
):
    monkeypatch.delenv(ACCESS_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit):
        run(command)
    assert complaint in capsys.readouterr().err


def test_every_query_appears_in_list_output_and_readme(capsys):
    run("list")
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in QUERIES if name not in listing or f"`{name}`" not in readme
    ] == []
