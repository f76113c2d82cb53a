WITH readings AS (
    SELECT id, dt, temp,
           row_number() OVER (PARTITION BY id ORDER BY dt)
               - row_number() OVER (PARTITION BY id, temp ORDER BY dt) AS run
    FROM {{distinct_readings}}
    WHERE temp IS NOT NULL
)
SELECT id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS readings, temp
FROM readings
GROUP BY id, temp, run
HAVING count(*) >= 6 AND max(dt) - min(dt) >= 10800
