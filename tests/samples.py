"""Helpers for building small input tables from inline test rows. Omitted columns are null."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import DATASET_SCHEMAS

Row = dict[str, Any]


def to_epoch_seconds(iso_string: str) -> int:
    """Convert an ISO date or datetime string, interpreted as UTC, to epoch seconds."""
    return int(
        datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc).timestamp()
    )


def to_utc_datetime(timestamp: str | float) -> datetime:
    """Convert an ISO string or epoch seconds to a UTC datetime."""
    seconds = to_epoch_seconds(timestamp) if isinstance(timestamp, str) else timestamp
    return datetime.fromtimestamp(seconds, timezone.utc)


START = to_epoch_seconds("2023-11-01")


def make_reading(
    city: int | None, dt: int | None, temp: float | None = 20.0, **overrides: Any
) -> Row:
    """Build a row for the raw readings table."""
    return {
        "id": city,
        "dt": dt,
        "temp": temp,
        "loaded_at": to_utc_datetime("2023-11-05"),
        **overrides,
    }


def make_forecast(name: str | None, slot_time: str, **overrides: Any) -> Row:
    """Build a forecast history row for the slot at `slot_time`."""
    issued_at = to_utc_datetime("2023-10-25")
    return {
        "name": name,
        "dt": to_epoch_seconds(slot_time),
        "dt_txt": slot_time,
        "issued_at": issued_at,
        **overrides,
    }


def make_document(
    city: int = 1, dt: int = START, temp: Any = 20.5, labels: Iterable = ("Rain",)
) -> Row:
    """Build a current-weather response document."""
    return {
        "id": city,
        "name": f"City {city}",
        "dt": dt,
        "main": {"temp": temp, "humidity": 80},
        "weather": [{"id": 500, "main": label} for label in labels],
    }


def make_reply(
    reply_id: int, body: Row | str | None, location: int = 1, **overrides: Any
) -> Row:
    """Build a recorded HTTP 200 response, fetched `reply_id` minutes after `START`."""
    return {
        "reply_id": reply_id,
        "location_id": location,
        "fetched_at": to_utc_datetime(START + 60 * reply_id),
        "status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **overrides,
    }


def make_payload(payload_id: int, document: Row) -> Row:
    """Build an ingested payload row, fetched `payload_id` minutes after `START`."""
    fetched_at = to_utc_datetime(START + 60 * payload_id)
    return {
        "payload_id": payload_id,
        "location_id": 1,
        "fetched_at": fetched_at,
        **document,
    }


def make_locations(*location_ids: int) -> list[Row]:
    """Build a locations table row for each ID."""
    return [
        {"location_id": location_id, "city": f"place {location_id}"}
        for location_id in location_ids
    ]


def _to_arrow_table(schema: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    spark_schema = StructType.fromDDL(DATASET_SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[Row]) -> str:
    """Append one Parquet file to each named table under `data_dir` and return that directory."""
    for name, rows in tables.items():
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows),
            path / f"part-{len(list(path.iterdir()))}.parquet",
        )
    return str(data_dir)
