-- Without the two keys, whose values are the warehouse's own choice.
WITH counted AS (
    SELECT *
    FROM raw_readings
    WHERE id IS NOT NULL AND dt IS NOT NULL
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY id, dt)
),
facts AS (
    SELECT id, dt, max(name) AS name, max(country) AS country, max(temp) AS temp,
           max(humidity) AS humidity, max(pressure) AS pressure, max(speed) AS speed
    FROM counted
    GROUP BY ALL
)
SELECT id, dt, make_timestamp(dt * 1000000)::DATE AS date, name, country,
       weather_id, main, description, 1 / count(*) OVER (PARTITION BY id, dt) AS weight,
       temp, humidity, pressure, speed
FROM facts JOIN (SELECT DISTINCT id, dt, weather_id, main, description FROM counted) USING (id, dt)
