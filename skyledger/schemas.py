"""Spark DDL schemas for the weather service's documents and the stored tables.

Schemas are never inferred on load: a field absent from a batch is null rather than missing, and a
whole-number temperature is still a double. Epochs (`dt`, `sunrise`, `sunset`) are in seconds, and
`timezone` is the offset in seconds east of UTC.
"""

import re


def _column_names(ddl: str) -> tuple[str, ...]:
    return tuple(field.split()[0] for field in re.sub("<[^>]*>", "", ddl).split(","))


CONDITIONS_TYPE = "ARRAY<STRUCT<id INT, main STRING, description STRING, icon STRING>>"

CURRENT_LAYOUT = f"""
    name STRING, id BIGINT, cod INT, dt BIGINT, timezone INT, visibility INT, base STRING,
    coord STRUCT<lon DOUBLE, lat DOUBLE>,
    main STRUCT<
        temp DOUBLE, temp_max DOUBLE, temp_min DOUBLE, feels_like DOUBLE,
        humidity INT, pressure INT, sea_level INT, grnd_level INT>,
    clouds STRUCT<`all` INT>,
    wind STRUCT<deg INT, speed DOUBLE, gust DOUBLE>,
    sys STRUCT<id INT, country STRING, sunrise BIGINT, sunset BIGINT>,
    weather {CONDITIONS_TYPE}
"""

FORECAST_LAYOUT = f"""
    city STRUCT<
        id BIGINT, name STRING, country STRING, population BIGINT, timezone INT,
        sunrise BIGINT, sunset BIGINT, coord STRUCT<lon DOUBLE, lat DOUBLE>>,
    list ARRAY<STRUCT<
        dt BIGINT, dt_txt STRING, pop DOUBLE, visibility INT,
        main STRUCT<
            temp DOUBLE, temp_max DOUBLE, temp_min DOUBLE, temp_kf DOUBLE, feels_like DOUBLE,
            humidity INT, pressure INT, sea_level INT, grnd_level INT>,
        rain STRUCT<`3h` DOUBLE>,
        sys STRUCT<pod STRING>,
        clouds STRUCT<`all` INT>,
        wind STRUCT<deg INT, gust DOUBLE, speed DOUBLE>,
        weather {CONDITIONS_TYPE}>>
"""

LOCATIONS_SCHEMA = """
    location_id BIGINT, city STRING, state_code STRING, country_code STRING,
    units STRING, lang STRING
"""

REPLIES_SCHEMA = (
    "reply_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP, status INT, body STRING"
)

LANDED_PAYLOADS_SCHEMA = (
    f"payload_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP, {CURRENT_LAYOUT}"
)

# The 24 columns of the raw layer: one row per reading and weather condition.
RAW_SCHEMA = """
    name STRING, temp DOUBLE, temp_max DOUBLE, temp_min DOUBLE, clouds INT, cod INT, dt BIGINT,
    timezone INT, main_feels_like DOUBLE, humidity INT, pressure INT, country STRING,
    sunrise BIGINT, sunset BIGINT, deg INT, speed DOUBLE, id BIGINT, main STRING,
    description STRING, icon STRING, weather_id INT, visibility INT, lon DOUBLE, lat DOUBLE
"""
RAW_COLUMNS = _column_names(RAW_SCHEMA)

RAW_READINGS_SCHEMA = f"{RAW_SCHEMA}, loaded_at TIMESTAMP"

# Same grain as the raw layer, with readable column names and timestamps as UTC strings.
TRUSTED_SCHEMA = """
    city STRING, country STRING, lat DOUBLE, lon DOUBLE, temp DOUBLE, temp_max DOUBLE,
    temp_min DOUBLE, main_weather STRING, description STRING, clouds INT, cod INT,
    date_hour STRING, timezone INT, main_feels_like DOUBLE, humidity INT, pressure INT,
    sunrise STRING, sunset STRING, deg INT, speed DOUBLE, id BIGINT, icon STRING,
    weather_id INT, visibility INT
"""
TRUSTED_COLUMNS = _column_names(TRUSTED_SCHEMA)

# One row per issue (a fetched forecast), three-hour slot and weather condition.
FORECAST_HISTORY_SCHEMA = """
    city_id BIGINT, name STRING, country STRING, coord STRUCT<lon DOUBLE, lat DOUBLE>,
    population BIGINT, timezone INT, sunrise BIGINT, sunset BIGINT,
    issued_at TIMESTAMP, dt BIGINT, dt_txt STRING,
    temp DOUBLE, temp_max DOUBLE, temp_min DOUBLE, temp_kf DOUBLE, feels_like DOUBLE,
    humidity INT, pressure INT, sea_level INT, grnd_level INT,
    pop DOUBLE, rain STRUCT<`3h` DOUBLE>, sys_pod STRING, visibility INT, clouds INT,
    deg INT, gust DOUBLE, speed DOUBLE,
    weather_id INT, main STRING, description STRING, icon STRING
"""
FORECAST_HISTORY_COLUMNS = _column_names(FORECAST_HISTORY_SCHEMA)

# Forecast history as written by the collection job, with `coord` and `rain` flattened.
COLLECTED_FORECASTS_SCHEMA = """
    issued_at TIMESTAMP, city_id BIGINT, name STRING, country STRING, lon DOUBLE, lat DOUBLE,
    population BIGINT, timezone INT, sunrise BIGINT, sunset BIGINT, dt BIGINT, dt_txt STRING,
    temp DOUBLE, temp_max DOUBLE, temp_min DOUBLE, temp_kf DOUBLE, feels_like DOUBLE,
    humidity INT, pressure INT, sea_level INT, grnd_level INT,
    pop DOUBLE, rain_3h DOUBLE, sys_pod STRING, visibility INT, clouds INT,
    deg INT, gust DOUBLE, speed DOUBLE,
    weather_id INT, main STRING, description STRING, icon STRING
"""
COLLECTED_FORECAST_COLUMNS = _column_names(COLLECTED_FORECASTS_SCHEMA)

DATASET_SCHEMAS = {
    "locations": LOCATIONS_SCHEMA,
    "current_replies": REPLIES_SCHEMA,
    "forecast_replies": REPLIES_SCHEMA,
    "landed_payloads": LANDED_PAYLOADS_SCHEMA,
    "raw_readings": RAW_READINGS_SCHEMA,
    "forecast_history": FORECAST_HISTORY_SCHEMA,
}
