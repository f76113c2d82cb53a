-- One row per city and time, with the greatest of each measure.
SELECT id, dt, make_timestamp(dt * 1000000)::DATE AS date,
       max(temp) AS temp, max(humidity) AS humidity, max(pressure) AS pressure,
       max(speed) AS speed, max(deg) AS deg, max(timezone) AS timezone, max(country) AS country,
       bool_or(main IS NOT DISTINCT FROM 'Rain') AS rainy
FROM raw_readings
WHERE id IS NOT NULL AND dt IS NOT NULL
GROUP BY id, dt
