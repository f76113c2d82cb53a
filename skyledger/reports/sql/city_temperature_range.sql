SELECT city_id, min(name) AS name,
       max(temp_max) AS max_temp,
       to_timestamp(first(dt ORDER BY temp_max DESC, dt) FILTER (temp_max IS NOT NULL)) AS max_at,
       min(temp_min) AS min_temp,
       to_timestamp(first(dt ORDER BY temp_min, dt) FILTER (temp_min IS NOT NULL)) AS min_at,
       avg(temp_max) AS mean_temp_max, avg(temp_min) AS mean_temp_min
FROM {{period_history}}
WHERE city_id IS NOT NULL
GROUP BY city_id
