SELECT id, dt, loaded_at, weather_id, temp,
       NULL::DOUBLE AS gust, NULL::INT AS sea_level, NULL::INT AS grnd_level
FROM raw_readings
UNION ALL
SELECT p.id, dt, fetched_at, w.id, p.main.temp, p.wind.gust, p.main.sea_level, p.main.grnd_level
FROM landed_payloads AS p, unnest(p.weather) AS conditions(w)
