-- One row per city, issue and slot, with the greatest of each measure.
SELECT city_id, issued_at, dt,
       max(temp) AS temp, max(temp_max) AS temp_max, max(temp_min) AS temp_min,
       max(humidity) AS humidity, max(pop) AS pop, max(gust) AS gust, max(rain."3h") AS rain_3h,
       max(country) AS country, bool_or(main IS NOT DISTINCT FROM 'Rain') AS rainy,
       coalesce(string_agg(DISTINCT main, ',' ORDER BY main), '') AS conditions
FROM forecast_history
WHERE city_id IS NOT NULL AND dt IS NOT NULL
GROUP BY city_id, issued_at, dt
