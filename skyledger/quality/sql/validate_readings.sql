SELECT id, dt, weather_id, loaded_at, temp,
       concat_ws(',',
           CASE WHEN id IS NULL THEN 'no_city' END,
           CASE WHEN coalesce(dt, 0) <= 0 THEN 'no_time' END,
           CASE WHEN temp IS NULL THEN 'no_temp' END,
           CASE WHEN least(temp, temp_min, temp_max) < -90
               OR greatest(temp, temp_min, temp_max) > 60 THEN 'temp_range' END,
           CASE WHEN temp_min > temp_max THEN 'min_above_max' END,
           CASE WHEN humidity < 0 OR humidity > 100 THEN 'humidity_range' END,
           CASE WHEN pressure < 800 OR pressure > 1100 THEN 'pressure_range' END,
           CASE WHEN speed < 0 OR deg < 0 OR deg > 360 THEN 'wind_range' END
       ) AS failed_rules
FROM raw_readings
WHERE failed_rules <> ''
