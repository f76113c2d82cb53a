SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at, count(*) AS copies
FROM raw_readings
GROUP BY ALL
