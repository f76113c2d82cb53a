-- The usable current-weather replies, with their documents as typed columns.
SELECT reply_id, location_id, fetched_at, unnest(json_transform(body, '{
    "name": "VARCHAR", "id": "BIGINT", "cod": "INT", "dt": "BIGINT", "timezone": "INT",
    "visibility": "INT",
    "coord": {"lon": "DOUBLE", "lat": "DOUBLE"},
    "main": {"temp": "DOUBLE", "temp_max": "DOUBLE", "temp_min": "DOUBLE", "feels_like": "DOUBLE",
             "humidity": "INT", "pressure": "INT"},
    "clouds": {"all": "INT"},
    "wind": {"deg": "INT", "speed": "DOUBLE"},
    "sys": {"id": "INT", "country": "VARCHAR", "sunrise": "BIGINT", "sunset": "BIGINT"},
    "weather": [{"id": "INT", "main": "VARCHAR", "description": "VARCHAR", "icon": "VARCHAR"}]
}'))
FROM {{usable_replies}}
WHERE feed = 'current'
