SELECT fetched_at, d.id, name, d.sys.country AS country,
       make_timestamp(d.dt * 1000000)::VARCHAR AS dt, timezone, cod,
       d.coord.lon AS lon, d.coord.lat AS lat,
       d.main.temp AS temp, d.main.temp_max AS temp_max, d.main.temp_min AS temp_min,
       d.main.feels_like AS main_feels_like, d.main.humidity AS humidity,
       d.main.pressure AS pressure, d.clouds."all" AS clouds, visibility,
       d.sys.id AS sys_id, d.sys.sunrise AS sunrise, d.sys.sunset AS sunset,
       d.wind.deg AS deg, d.wind.speed AS speed,
       w.main AS main, w.icon AS icon, w.id AS weather_id
FROM {{current_documents}} AS d, unnest(d.weather) AS conditions(w)
WHERE location_id IN (SELECT location_id FROM locations)
