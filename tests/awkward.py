"""Small edge-case input tables with ties, nulls, duplicates and boundary values.

All data is synthetic, including the malformed reply bodies. Values are sampled from short lists
with a fixed seed, so that collisions which are rare in real data are common.
"""

from __future__ import annotations

import json
from itertools import product
from random import Random

from tests.samples import Row, to_epoch_seconds, to_utc_datetime, make_reading

_FIRST_DAY = to_epoch_seconds("2023-10-29")
_CITY_NAMES = ["Alfa", "alfa ", "Álfa", "Beta", "Gama", "ｚeta", "𐐎𐐴", 'O\'"x"\n', None]
_COUNTRIES = ["XA", "XA", "XB", "xb", None]
_CONDITION_LABELS = [
    "Rain",
    "Rain",
    "Rain",
    "rain",
    "Rain ",
    "Clouds",
    "Clear",
    "MIST",
    "Haze",
    None,
]
_TEMPS = [8.06, 16.06, 16.05, 11.06, 20.01, 20.02, 20.02, -0.01, -3.0, 12.345]
_EDGE_CASE_TEMPS = [-90.0, 60.0, 60.01, -999.0, 293.15, None, None]
_TIME_STEPS_SECONDS = [
    1,
    1799,
    3600,
    3600,
    5400,
    5400,
    10800,
    10800,
    10801,
    21599,
    21600,
    86400,
    86401,
    172799,
]
_LOAD_TIMES = ["2023-11-10", "2023-11-29T23:59:59", "2023-11-30", "2023-12-05"]
_POSITIONS = [
    *[(10.0, 20.0)] * 6,
    *[(10.0 + 0.4 * step, 20.0) for step in range(1, 6)],
    *[(0.1, 179.9), (0.1, -179.9), (0.0, 180.0), (0.0, -180.0), (-0.2, 179.7)],
    *[(90.0, 0.0), (90.0, 77.0), (89.8, 10.0), (89.8, -170.0), (89.5, 100.0)],
    *[
        (-45.0, -60.0),
        (-45.0, -59.9),
        (-45.0, -60.1),
        (-89.9, 5.0),
        (95.0, 0.0),
        (None, None),
    ],
]
_MALFORMED_BODIES = [
    *(None, "", " ", "[]", "{}", "null", "<html>busy</html>", '{"id": 1', "{'id': 1}"),
    *(
        '{"id": 1} trailing',
        '{"id": 1}{"id": 2}',
        '[{"id": 1}]',
        '{"weather": {}, "list": {}}',
    ),
    '{"id": "12", "dt": 1.5, "visibility": 9999999999, "main": {"temp": "21,5", "humidity": "-7"}}',
    '{"id": true, "main": {"temp": "-3.25", "temp_max": "1e2", "temp_min": 1e1, "pressure": 80.0}}',
    '{"main": [{"temp": 1}], "visibility": null, "city": "none"}',
    '{"main": {"temp": {"value": 1}, "temp_max": true, "temp_min": null}, "city": {"id": "1"}}',
    '{"id": 3, "dt": 5, "weather": [null], "list": [null, {"weather": [null]}], "x": [[1.5], {}]}',
]


def _inject_nulls(rng: Random, row: Row, keep: tuple[str, ...] = ()) -> Row:
    return {
        k: None if k not in keep and rng.random() < 0.03 else v for k, v in row.items()
    }


def _random_temp(rng: Random) -> float | None:
    return rng.choice(_EDGE_CASE_TEMPS if rng.random() < 0.1 else _TEMPS)


def _inject_duplicates(rng: Random, rows: list[Row]) -> list[Row]:
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_raw_readings(rng: Random) -> list[Row]:
    rows = []
    for city_id, (lat, lon) in enumerate(_POSITIONS, start=1):
        dt = _FIRST_DAY + rng.choice([0, 0, 0, 3, 24]) * 86400
        temp = _random_temp(rng)
        name = rng.choice(_CITY_NAMES)
        country = rng.choice(_COUNTRIES)
        for _ in range(400 if city_id == 1 else rng.choice([3, 30, 40])):
            dt += rng.choice(
                _TIME_STEPS_SECONDS[:11] if city_id == 1 else _TIME_STEPS_SECONDS
            )
            temp = (
                temp
                if rng.random() < (0.7 if city_id % 3 == 1 else 0.1)
                else _random_temp(rng)
            )
            for _ in range(rng.choice([1, 1, 2])):
                row = {
                    "id": city_id,
                    "dt": 0 if rng.random() < 0.005 else dt,
                    "name": rng.choice(_CITY_NAMES) if rng.random() < 0.1 else name,
                    "country": country,
                    "lat": lat,
                    "lon": lon,
                    "timezone": rng.choice([-10800] * 20 + [49500]),
                    "temp": _random_temp(rng) if rng.random() < 0.04 else temp,
                    "temp_min": _random_temp(rng),
                    "temp_max": _random_temp(rng),
                    "humidity": rng.choice([0, 55, 100, 101, -1, None, None]),
                    "pressure": rng.choice([800, 1013, 1100, 799, None]),
                    "speed": rng.choice([0.0, 0.49, 0.5, 7.5, -1.0]),
                    "deg": rng.choice([0, 22, 23, 180, 337, 338, 360, 361, -1]),
                    "sunrise": rng.choice([0, dt]),
                    "main": rng.choice(_CONDITION_LABELS),
                    "loaded_at": to_utc_datetime(rng.choice(_LOAD_TIMES)),
                }
                rows.append(_inject_nulls(rng, row, keep=("loaded_at",)))
    # Three cities with no gaps in their daily readings.
    for city_id, day in product((51, 52, 53), range(34)):
        rows.append(make_reading(city_id, _FIRST_DAY + day * 86400, rng.choice(_TEMPS)))
    return _inject_duplicates(rng, rows)


def _generate_forecast_history(rng: Random) -> list[Row]:
    rows = []
    for _ in range(1800):
        city_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 99])
        day = rng.choice([0, 1, 2, 2, 3, 3, 8, 9, 26, 31, 32, 33])
        dt = _FIRST_DAY + day * 86400 + rng.choice([0, 0, 10800, 21600, 75600, 5400])
        dt_txt = to_utc_datetime(dt).strftime("%Y-%m-%d %H:%M:%S")
        malformed_timestamps = [
            "",
            "2023-11-31 00:00:00",
            "2023-11-1 00:00",
            "01/11/2023",
            dt_txt[:10],
        ]
        row = {
            "city_id": city_id,
            "name": _CITY_NAMES[city_id % len(_CITY_NAMES)],
            "country": _COUNTRIES[city_id % 3 * 2],
            "issued_at": to_utc_datetime(
                dt - rng.choice([-60, -0.5, 0, 0.5, 60, 120, 86400, 300000])
            ),
            "dt": dt,
            "dt_txt": (
                rng.choice(malformed_timestamps) if rng.random() < 0.1 else dt_txt
            ),
            "temp": rng.choice(_TEMPS),
            "temp_max": rng.choice(_TEMPS),
            "temp_min": None if city_id == 4 else rng.choice(_TEMPS),
            "humidity": None if city_id == 5 else rng.choice([40, 41, 90]),
            "pop": rng.choice(
                [0.0, 0.1, 0.3, 0.7, 0.8999999999999999, 1.0, 1.01, -0.1]
            ),
            "rain": rng.choice([None, {"3h": None}, {"3h": 0.25}]),
            "gust": rng.choice([1.5, 9.0]),
            "sys_pod": rng.choice("dn"),
            "main": rng.choice(_CONDITION_LABELS),
        }
        rows.append(_inject_nulls(rng, row, keep=("issued_at",)))
    return _inject_duplicates(rng, rows)


def _conditions(rng: Random) -> list[Row]:
    return [
        {"id": 500, "main": rng.choice(_CONDITION_LABELS)}
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]


def _generate_current_document(rng: Random, reading: Row) -> Row:
    temp = rng.choice([reading["temp"], _random_temp(rng)])
    document = {
        "id": reading["id"],
        "dt": reading["dt"] and reading["dt"] + rng.choice([0, 0, 7]),
        "name": reading["name"],
        "main": {
            "temp": temp,
            "humidity": reading["humidity"],
            "pressure": reading["pressure"],
        },
        "wind": {"speed": 10, "gust": 12.5},
        "sys": {"country": reading["country"], "sunrise": reading["sunrise"]},
        "weather": _conditions(rng),
    }
    return _inject_nulls(rng, document)


def _generate_forecast_document(rng: Random) -> Row:
    slots = [
        {
            "dt": to_epoch_seconds("2023-12-07")
            + rng.choice([-1, 0, 10800, 7 * 86400, 7 * 86400 + 1]),
            "main": {"temp": _random_temp(rng), "humidity": 70},
            "pop": rng.choice([0, 0.5]),
            "rain": rng.choice([None, {"3h": 2}]),
            "weather": _conditions(rng),
        }
        for _ in range(rng.choice([0, 3, 6]))
    ]
    city = {"id": rng.choice([1, 2, 3, None]), "name": rng.choice(_CITY_NAMES)}
    return {"city": city, "list": [_inject_nulls(rng, slot) for slot in slots]}


def _generate_envelope(rng: Random) -> Row:
    offset = rng.choice([-2, -1, -1, 0, 1]) * 86400 + rng.choice(
        [0, 0, 0.5, 300, 700, 86399]
    )
    return {
        "location_id": rng.randint(1, 9),
        "fetched_at": to_utc_datetime(to_epoch_seconds("2023-12-07") + offset),
    }


def _generate_replies(rng: Random, documents: list[Row]) -> list[Row]:
    def to_json(document: Row) -> str:
        indent = rng.choice([None, "\t"])
        return json.dumps(document, indent=indent, ensure_ascii=rng.random() < 0.5)

    responses = [(200, body) for body in [*map(to_json, documents), *_MALFORMED_BODIES]]
    responses += [
        (rng.choice([None, 404, 429, 503]), to_json(document)) for document in documents
    ]
    rng.shuffle(responses)
    rows = [
        {
            "reply_id": reply_id,
            **_generate_envelope(rng),
            "status": status,
            "body": body,
        }
        for reply_id, (status, body) in enumerate(responses)
    ]
    return _inject_duplicates(rng, rows)


def _generate_locations(rng: Random) -> list[Row]:
    return [
        {
            "location_id": location_id,
            "city": rng.choice(["são joão", "a&b=c?/,", " ~*-._+% ", "", "𐐎"]),
            "state_code": rng.choice(["PR", "", None]),
            "country_code": rng.choice(["XA", None]),
            "units": ["metric", "imperial", "standard", "Metric", None][
                location_id % 5
            ],
            "lang": rng.choice(["pt_br", None]),
        }
        for location_id in (1, 2, 3, 4, 5, 6, 7, 8, 20, 21)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Row]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = Random(seed)
    raw_readings = _generate_raw_readings(rng)
    source_readings = [row for row in raw_readings if "name" in row][:60]
    documents = [
        _generate_current_document(rng, reading)
        for reading in rng.choices(source_readings, k=150)
    ]
    payloads = [
        {"payload_id": n, **_generate_envelope(rng), **doc}
        for n, doc in enumerate(documents)
    ]
    return {
        "locations": _generate_locations(rng),
        "current_replies": _generate_replies(rng, documents),
        "forecast_replies": _generate_replies(
            rng, [_generate_forecast_document(rng) for _ in range(40)]
        ),
        "landed_payloads": _inject_duplicates(rng, payloads),
        "raw_readings": raw_readings,
        "forecast_history": _generate_forecast_history(rng),
    }
