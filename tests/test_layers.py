"""Tests that collection and layer loads neither lose nor duplicate data, even after failures."""

import json
import time
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import Period
from skyledger.plans import collection, layers
from skyledger.plans.lakehouse import LAYERS, Lakehouse
from skyledger.plans.maintenance import compact
from skyledger.plans.revisions import refresh_changed_days
from skyledger.quality.loads import audit_loads
from skyledger.schemas import RAW_SCHEMA
from skyledger.sources import files
from skyledger.sources.datasets import read_dataset
from skyledger.sources.layer_tables import RawTable
from skyledger.sources.rejects import RejectTable
from skyledger.sources.tables import SchemaConflict, append_with_schema_evolution
from skyledger.sql_checks import load_sql
from tests.comparing import assert_matches_sql, connect_duckdb, rows_of
from tests.samples import START, make_document, make_locations, make_reply, table
from tests.stopping import stopped_at

SQL = load_sql()


def make_inputs(spark, *replies):
    return table(spark, "locations", make_locations(1, 2)), table(
        spark, "current_replies", replies
    )


def test_replies_for_known_locations_are_landed_unchanged_or_rejected_once(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path / "landing")
    with stopped_at(RejectTable, "record"):
        collection.collect_current_weather(spark, awkward_dir, path)
    collection.collect_current_weather(spark, awkward_dir, path)
    landed = collection.collect_current_weather(spark, awkward_dir, path).collect()

    with connect_duckdb(awkward_dir) as conn:
        expected_replies = conn.sql(f"""
            SELECT DISTINCT reply_id, location_id, city, status, body,
                   strftime(make_timestamp(epoch_us(fetched_at)), '%Y%m%d'),
                   reply_id IN (SELECT reply_id FROM ({SQL["json_objects"]}) WHERE feed = 'current')
            FROM current_replies JOIN locations USING (location_id) ORDER BY reply_id
        """).fetchall()
    assert [(*row[:4], json.loads(row["payload"])) for row in sorted(landed)] == [
        (reply_id, location_id, city, day, json.loads(body))
        for reply_id, location_id, city, _, body, day, is_valid in expected_replies
        if is_valid
    ]
    assert rows_of(
        collection.get_reject_table(spark, path).read(), "reply_id", "status", "body"
    ) == [
        (reply_id, status, body)
        for reply_id, _, _, status, body, _, is_valid in expected_replies
        if not is_valid
    ]


def test_landing_writes_json_lines_without_precision_loss(spark, tmp_path):
    bodies = [
        '{"x": 0.12345678901234567890123, "_reply": "\\t"}',
        " {\r\n\t} ",
        '{"é": "\\u00e9"}',
    ]
    replies = (make_reply(reply_id, body) for reply_id, body in enumerate(bodies))
    landing = collection.land_replies(
        *make_inputs(spark, *replies), str(tmp_path / "landing")
    )

    assert rows_of(landing.read(), "reply_id", "payload")[0] == (0, bodies[0])
    file_contents = [
        file.read_text() for file in tmp_path.glob("landing/ingest_day=20231101/part-*")
    ]
    assert (
        len([json.loads(line) for text in file_contents for line in text.splitlines()])
        == 3
    )
    cities_df = spark.read.schema("_reply STRUCT<city STRING>").json(landing.path)
    assert cities_df.filter(col("_reply.city") == "place 1").count() == 3


@pytest.mark.parametrize(
    "job", [collection.collect_daily_history, collection.collect_forecast_history]
)
def test_restart_completes_partially_written_history(spark, awkward_dir, tmp_path, job):
    path = tmp_path / "history"
    job(spark, awkward_dir, str(path))
    rejects = rows_of(collection.get_reject_table(spark, str(path)).read())
    next(path.glob("*/part-*")).unlink()

    assert_matches_sql(
        job(spark, awkward_dir, str(path)), SQL[job.__name__], awkward_dir
    )
    assert rows_of(collection.get_reject_table(spark, str(path)).read()) == rejects


def test_raw_load_discovers_new_files_recursively_and_quarantines_corrupt_records(
    spark, tmp_path
):
    def write_landing_file(name, *lines):
        file = tmp_path / "landing" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(lines))

    def load():
        layers.load_raw(spark, str(tmp_path / "landing"), str(tmp_path / "raw"))
        return rows_of(
            layers.read_raw(spark, str(tmp_path / "raw")), "id", "temp", "main"
        )

    # The last three lines are intentionally invalid.
    valid_json = json.dumps(make_document(1, temp=20, labels=["Rain", "Mist"]))
    write_landing_file(
        "name=a b/1.json",
        valid_json,
        "",
        json.dumps(make_document(2, labels=[])),
        "[]",
        "{",
        '{"dt": "x"}',
    )
    initial_rows = [(1, 20.0, "Mist"), (1, 20.0, "Rain")]
    assert load() == initial_rows and load() == initial_rows

    write_landing_file("deep/er/2.json", json.dumps(make_document(3)))
    assert load() == [*initial_rows, (3, 20.5, "Rain")]
    assert rows_of(
        layers.read_corrupt_records(spark, str(tmp_path / "raw")), "line", "reason"
    ) == [
        ("[]", "malformed"),
        ("{", "malformed"),
        ('{"dt": "x"}', "mistyped"),
    ]


def test_interrupted_incremental_runs_match_single_full_run(
    spark, awkward_dir, tmp_path
):
    locations = read_dataset(spark, awkward_dir, "locations")
    replies = read_dataset(spark, awkward_dir, "current_replies")
    lakehouse = Lakehouse(spark, str(tmp_path)).run(
        locations, replies.filter("reply_id < 150")
    )
    # Delete the checkpoint commit files so the streams replay a batch that was already written.
    for commit_file in list(tmp_path.glob("*/_progress/commits/*")):
        commit_file.unlink()
    with stopped_at(files, "create_text", after=True):
        lakehouse.run(locations, replies)
    for layer in LAYERS:
        lakehouse.run(locations, replies, layer)

    assert_matches_sql(lakehouse.refined(), SQL["run_all_layers"], awkward_dir)
    rejects_sql = f"""
        SELECT reply_id, reason
        FROM ({SQL["quarantine_bad_replies"]}) JOIN locations USING (location_id)
        WHERE feed = 'current' AND reason <> 'no_conditions'
    """
    assert_matches_sql(
        lakehouse.rejects().select("reply_id", "reason"), rejects_sql, awkward_dir
    )


def test_failed_layer_blocks_downstream_layers(spark, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path))
    with stopped_at(StreamingQuery, "awaitTermination", after=True):
        lakehouse.run(*make_inputs(spark, make_reply(1, make_document())))
    assert lakehouse.raw().count() == 1
    assert not (tmp_path / "trusted").exists() and lakehouse.refined().isEmpty()


def test_streaming_layers_propagate_new_replies(spark, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path), file_format="orc")
    queries = lakehouse.follow("200 milliseconds")
    try:
        lakehouse.run(
            *make_inputs(spark, make_reply(1, make_document(temp=20.01))),
            layer="landing",
        )
        new_replies = make_reply(2, make_document(temp=20.02)), make_reply(
            3, make_document(dt=START + 86400)
        )
        lakehouse.run(*make_inputs(spark, *new_replies), layer="landing")
        deadline = time.monotonic() + 120
        while lakehouse.refined().agg(F.sum("row_count")).first()[0] != 3:
            assert time.monotonic() < deadline and all(
                query.isActive for query in queries
            )
    finally:
        for query in queries:
            query.stop()

    assert rows_of(lakehouse.refined(), "row_count", "daily_avg_temp") == [
        (1, 20.5),
        (2, 20.02),
    ]
    second_day = Period(date(2023, 11, 2), date(2023, 11, 3))
    trusted = lakehouse.trusted(second_day)
    assert rows_of(trusted, "city", "date_hour") == [("City 1", "2023-11-02 00:00:00")]


def test_out_of_range_timestamps_do_not_fail_any_layer(spark, tmp_path):
    replies = (
        make_reply(1, make_document()),
        make_reply(2, make_document(dt=2**62)),
        make_reply(3, make_document(dt=10**13)),
    )
    lakehouse = Lakehouse(spark, str(tmp_path)).run(*make_inputs(spark, *replies))
    assert lakehouse.trusted().count() == 3
    assert rows_of(lakehouse.refined(), "date", "row_count") == [(date(2023, 11, 1), 1)]


def test_raw_and_trusted_tables_contain_all_24_columns(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    document = {
        **{
            "name": "Alfa",
            "id": 1,
            "cod": 200,
            "dt": START,
            "timezone": -3600,
            "visibility": 900,
        },
        "coord": {"lon": 1.5, "lat": 2.5},
        "main": dict(
            temp=3.5, temp_max=4.5, temp_min=0.5, feels_like=6, humidity=7, pressure=8
        ),
        "clouds": {"all": 9},
        "wind": {"deg": 10, "speed": 11.5},
        "sys": {
            "id": 12,
            "country": "XA",
            "sunrise": START + 60,
            "sunset": START + 120,
        },
        "weather": [
            {"id": 500, "main": "Rain", "description": "light rain", "icon": "10d"}
        ],
    }
    (tmp_path / "landing" / "1.json").write_text(json.dumps(document))
    layers.load_raw(spark, f"{tmp_path}/landing", f"{tmp_path}/raw")
    layers.load_trusted(spark, f"{tmp_path}/raw", f"{tmp_path}/trusted")

    common_fields = dict(
        id=1, cod=200, timezone=-3600, visibility=900, lon=1.5, lat=2.5, temp=3.5
    )
    common_fields |= dict(
        temp_max=4.5, temp_min=0.5, main_feels_like=6, humidity=7, pressure=8, clouds=9
    )
    common_fields |= dict(
        deg=10, speed=11.5, country="XA", weather_id=500, description="light rain"
    )
    raw_fields = dict(
        name="Alfa", main="Rain", dt=START, sunrise=START + 60, sunset=START + 120
    )
    trusted_fields = dict(
        city="Alfa", main_weather="Rain", date_hour="2023-11-01 00:00:00"
    )
    trusted_fields |= dict(sunrise="2023-11-01 00:01:00", sunset="2023-11-01 00:02:00")
    common_fields["icon"] = "10d"
    assert (
        layers.read_raw(spark, f"{tmp_path}/raw").first().asDict()
        == common_fields | raw_fields
    )
    assert (
        layers.read_trusted(spark, f"{tmp_path}/trusted").first().asDict()
        == common_fields | trusted_fields
    )


def test_lakehouse_raw_table_supports_schema_evolution_and_maintenance(spark, tmp_path):
    def make_gust_reply(reply_id, dt, temp):
        return make_reply(
            reply_id, make_document(dt=dt, temp=temp) | {"wind": {"gust": reply_id}}
        )

    def load(*replies, **options):
        return Lakehouse(spark, str(tmp_path), **options).run(
            *make_inputs(spark, *replies)
        )

    load(
        make_gust_reply(1, START, 10),
        make_gust_reply(2, START, 10),
        make_gust_reply(3, START + 86400, 30),
    )
    watermark = datetime.now(UTC)
    lakehouse = load(
        make_gust_reply(4, START, 10),
        make_gust_reply(5, START + 60, 20),
        add_columns=["gust"],
    )
    (tmp_path / "raw_readings.parquet").symlink_to(tmp_path / "raw")

    audit = audit_loads(lakehouse.raw()).orderBy("loaded_at")
    counts = audit.select("row_count", "new_readings", "repeated_readings")
    assert counts.collect() == [(3, 2, 0), (2, 1, 1)]
    summary = refresh_changed_days(spark, str(tmp_path), watermark)
    assert rows_of(summary, "readings", "mean_temp", "refreshed") == [
        (1, 30, False),
        (2, 15, True),
    ]
    with pytest.raises(ValueError, match="a stream fills"):
        append_with_schema_evolution(lakehouse.raw(), lakehouse.raw_path)

    compact(RawTable(spark, lakehouse.raw_path))
    load(make_gust_reply(6, START + 120, 40))
    expected_rows = [(10, None, 2), (30, None, 1), (10, 4, 1), (20, 5, 1), (40, 6, 1)]
    assert set(rows_of(lakehouse.raw(), "temp", "gust", "copies")) == set(expected_rows)
    assert rows_of(lakehouse.trusted(), "gust") == [(None,)] * 3 + [(4,), (5,), (6,)]


def test_schema_evolution_preserves_existing_files_and_rejects_type_changes(
    spark, tmp_path, monkeypatch
):
    def load(record_id, *added_columns):
        inputs = make_inputs(
            spark,
            make_reply(record_id, make_document(record_id) | {"wind": {"gust": 7}}),
        )
        return Lakehouse(spark, str(tmp_path), "orc", added_columns).run(*inputs)

    load(1)
    initial_mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.orc")}
    with stopped_at(files, "create_text", after=True):
        load(2, "gust", "sea_level")
    load(2, "gust", "sea_level")

    lakehouse = Lakehouse(spark.newSession(), str(tmp_path), "orc")
    for layer in (lakehouse.raw(), lakehouse.trusted()):
        assert rows_of(layer, "id", "gust", "sea_level") == [
            (1, None, None),
            (2, 7.0, None),
        ]
    assert initial_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in initial_mtimes.items()
    )

    conflicting_schema = layers.CURRENT_LAYOUT.replace("gust DOUBLE", "gust STRING")
    monkeypatch.setattr(layers, "CURRENT_LAYOUT", conflicting_schema)
    with pytest.raises(SchemaConflict, match="gust is double in the table"):
        load(3)


def test_refresh_rejects_raw_table_without_loaded_at(spark, tmp_path):
    table(spark, RAW_SCHEMA, [{"id": 1}]).write.parquet(
        f"{tmp_path}/raw_readings.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns loaded_at"):
        refresh_changed_days(spark, str(tmp_path))
