WITH numbered AS (
    SELECT *, coalesce(len(weather), 0)::INT AS conditions,
           unnest(CASE WHEN len(weather) > 0 THEN range(len(weather)) ELSE [NULL] END) AS i
    FROM (SELECT DISTINCT ON (payload_id) * FROM landed_payloads)
)
SELECT payload_id, i::INT AS position, conditions, id, dt, p.main.temp AS temp,
       weather[i + 1].id AS weather_id, weather[i + 1].main AS main,
       weather[i + 1].description AS description
FROM numbered AS p
