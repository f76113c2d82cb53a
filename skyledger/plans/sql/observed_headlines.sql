WITH sound AS (
    SELECT *
    FROM raw_readings
    WHERE id IS NOT NULL AND dt > 0 AND temp IS NOT NULL
        AND least(temp, temp_min, temp_max) >= -90 AND greatest(temp, temp_min, temp_max) <= 60
        AND coalesce(temp_min <= temp_max, true)
        AND coalesce(humidity BETWEEN 0 AND 100, true)
        AND coalesce(pressure BETWEEN 800 AND 1100, true)
        AND coalesce(speed >= 0, true) AND coalesce(deg BETWEEN 0 AND 360, true)
),
forecast_history AS (
    SELECT max(name) AS name, dt, make_timestamp(dt * 1000000)::VARCHAR AS dt_txt,
           max(temp) AS temp, max(temp_max) AS temp_max, max(temp_min) AS temp_min,
           max(humidity) AS humidity, max(main) FILTER (main = 'Rain') AS main
    FROM sound
    GROUP BY id, dt
)
SELECT * FROM {{build_refined_layer}}
