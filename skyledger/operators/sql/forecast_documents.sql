-- The usable forecast replies, with their documents as typed columns.
SELECT reply_id, location_id, fetched_at, unnest(json_transform(body, '{
    "city": {"id": "BIGINT", "name": "VARCHAR", "country": "VARCHAR", "population": "BIGINT",
             "timezone": "INT", "sunrise": "BIGINT", "sunset": "BIGINT",
             "coord": {"lon": "DOUBLE", "lat": "DOUBLE"}},
    "list": [{
        "dt": "BIGINT", "dt_txt": "VARCHAR", "pop": "DOUBLE", "visibility": "INT",
        "main": {"temp": "DOUBLE", "temp_max": "DOUBLE", "temp_min": "DOUBLE", "temp_kf": "DOUBLE",
                 "feels_like": "DOUBLE", "humidity": "INT", "pressure": "INT", "sea_level": "INT",
                 "grnd_level": "INT"},
        "rain": {"3h": "DOUBLE"}, "sys": {"pod": "VARCHAR"}, "clouds": {"all": "INT"},
        "wind": {"deg": "INT", "gust": "DOUBLE", "speed": "DOUBLE"},
        "weather": [{"id": "INT", "main": "VARCHAR", "description": "VARCHAR", "icon": "VARCHAR"}]
    }]
}'))
FROM {{usable_replies}}
WHERE feed = 'forecast'
