WITH slots AS (
    SELECT d.city.id AS city_id, fetched_at, reply_id,
           unnest(d.list) AS s, generate_subscripts(d.list, 1) AS place
    FROM {{forecast_documents}} AS d
)
SELECT city_id, s.dt AS dt, fetched_at AS issued_at, s.main.temp AS temp,
       s.main.humidity AS humidity, s.pop AS pop, s.rain."3h" AS rain_3h
FROM slots
WHERE city_id IS NOT NULL AND s.dt IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_id, s.dt ORDER BY fetched_at DESC, reply_id DESC, place
) = 1
