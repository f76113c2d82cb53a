"""Schema conversions between layers. All are projections, so they work in batch and streaming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
    struct,
)

from skyledger.functions.times import utc_text
from skyledger.schemas import FORECAST_HISTORY_COLUMNS, RAW_COLUMNS, TRUSTED_COLUMNS


def _build_field_paths(parent: str, fields: str) -> dict[str, str]:
    return {field: f"{parent}.{field}" for field in fields.split()}


# Nested field path of each flat column. `slot` and `condition` are the exploded array elements.
_CONDITION_PATHS = {
    "weather_id": "condition.id",
    **_build_field_paths("condition", "main description icon"),
}

_CURRENT_PATHS = {
    **_build_field_paths(
        "main", "temp temp_max temp_min humidity pressure sea_level grnd_level"
    ),
    **_build_field_paths("wind", "deg speed gust"),
    **_build_field_paths("sys", "country sunrise sunset"),
    **_build_field_paths("coord", "lon lat"),
    "main_feels_like": "main.feels_like",
    "clouds": "clouds.all",
    "sys_id": "sys.id",
    **_CONDITION_PATHS,
}

_FORECAST_PATHS = {
    "issued_at": "fetched_at",
    "city_id": "city.id",
    **_build_field_paths(
        "city", "name country coord population timezone sunrise sunset"
    ),
    **_build_field_paths("city.coord", "lon lat"),
    **_build_field_paths("slot", "dt dt_txt pop rain visibility"),
    **_build_field_paths("slot.main", "temp temp_max temp_min temp_kf feels_like"),
    **_build_field_paths("slot.main", "humidity pressure sea_level grnd_level"),
    "rain_3h": "slot.rain.3h",
    "sys_pod": "slot.sys.pod",
    "clouds": "slot.clouds.all",
    **_build_field_paths("slot.wind", "deg gust speed"),
    **_CONDITION_PATHS,
}


def _resolve_columns(paths: Mapping[str, str], columns: Sequence[str]) -> list[Column]:
    return [col(paths.get(name, name)).alias(name) for name in columns]


def flatten_current(
    documents_df: DataFrame, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Flatten current-weather documents to one row per condition, dropping those without any.

    `columns` may include any flat column, any top-level column and `position`, the condition index.
    """
    conditions_df = documents_df.select(
        "*", posexplode("weather").alias("position", "condition")
    )
    return conditions_df.select(_resolve_columns(_CURRENT_PATHS, columns))


def nest_current(raw_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each raw row into a single-condition document. `flatten_current` reverses this."""
    fields_by_parent: dict[str, list[Column]] = {}
    for name in RAW_COLUMNS:
        parent, _, field = _CURRENT_PATHS.get(name, name).rpartition(".")
        fields_by_parent.setdefault(parent, []).append(col(name).alias(field))
    top_level = fields_by_parent.pop("")
    weather = array(struct(fields_by_parent.pop("condition")))
    structs = (
        struct(fields).alias(parent) for parent, fields in fields_by_parent.items()
    )
    return raw_df.select(*top_level, *structs, weather.alias("weather"), *extra_cols)


def flatten_current_outer(documents_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like `flatten_current`, but keep documents without conditions, with a null `position`.

    Filtering to a position of 0 or null yields each document exactly once. `columns` may also
    include `conditions`, the length of the array.
    """
    conditions_df = documents_df.select(
        "*",
        coalesce(array_size("weather"), lit(0)).alias("conditions"),
        posexplode_outer("weather").alias("position", "condition"),
    )
    return conditions_df.select(_resolve_columns(_CURRENT_PATHS, columns))


def _explode_slots(documents_df: DataFrame) -> DataFrame:
    return documents_df.select("*", posexplode("list").alias("slot_position", "slot"))


def flatten_slots(documents_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flatten forecast documents to one row per slot, indexed by `slot_position`."""
    return _explode_slots(documents_df).select(
        _resolve_columns(_FORECAST_PATHS, columns)
    )


def flatten_forecast(
    documents_df: DataFrame, columns: Sequence[str] = FORECAST_HISTORY_COLUMNS
) -> DataFrame:
    """Flatten forecast documents to one row per slot (`slot_position`) and condition (`position`)."""
    conditions_df = _explode_slots(documents_df).select(
        "*", posexplode("slot.weather").alias("position", "condition")
    )
    return conditions_df.select(_resolve_columns(_FORECAST_PATHS, columns))


def to_trusted(raw_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert raw rows to the trusted schema, with epochs as UTC strings. No rows are filtered."""
    formatted_df = raw_df.withColumnsRenamed(
        {"name": "city", "main": "main_weather"}
    ).withColumns(
        {
            "date_hour": utc_text(col("dt")),
            "sunrise": utc_text(col("sunrise")),
            "sunset": utc_text(col("sunset")),
        }
    )
    return formatted_df.select(*TRUSTED_COLUMNS, *extra_cols)
