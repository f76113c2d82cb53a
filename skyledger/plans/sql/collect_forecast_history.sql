SELECT fetched_at AS issued_at, d.city.id AS city_id, d.city.name AS name,
       d.city.country AS country, d.city.coord.lon AS lon, d.city.coord.lat AS lat,
       d.city.population AS population, d.city.timezone AS timezone,
       d.city.sunrise AS sunrise, d.city.sunset AS sunset, s.dt AS dt, s.dt_txt AS dt_txt,
       s.main.temp AS temp, s.main.temp_max AS temp_max, s.main.temp_min AS temp_min,
       s.main.temp_kf AS temp_kf, s.main.feels_like AS feels_like, s.main.humidity AS humidity,
       s.main.pressure AS pressure, s.main.sea_level AS sea_level, s.main.grnd_level AS grnd_level,
       s.pop AS pop, s.rain."3h" AS rain_3h, s.sys.pod AS sys_pod, s.visibility AS visibility,
       s.clouds."all" AS clouds, s.wind.deg AS deg, s.wind.gust AS gust, s.wind.speed AS speed,
       w.id AS weather_id, w.main AS main, w.description AS description, w.icon AS icon
FROM {{forecast_documents}} AS d, unnest(d.list) AS slots(s), unnest(s.weather) AS conditions(w)
WHERE location_id IN (SELECT location_id FROM locations)
