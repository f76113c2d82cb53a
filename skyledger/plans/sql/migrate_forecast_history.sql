SELECT issued_at, city_id, name, coord.lon AS lon, coord.lat AS lat, dt, dt_txt, temp,
       rain."3h" AS rain_3h, weather_id, main
FROM forecast_history
UNION ALL
SELECT issued_at, city_id, name, lon, lat, dt, dt_txt, temp, rain_3h, weather_id, main
FROM {{collect_forecast_history}}
