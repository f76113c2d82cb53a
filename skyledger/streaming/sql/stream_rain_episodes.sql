WITH rain AS (
    SELECT id, dt, dt - lag(dt) OVER (PARTITION BY id ORDER BY dt) AS pause
    FROM {{distinct_readings}}
    WHERE rainy
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 21600) OVER (PARTITION BY id ORDER BY dt) AS episode
    FROM rain
)
SELECT id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS readings
FROM numbered
GROUP BY id, episode
