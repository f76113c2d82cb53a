WITH readings AS (
    SELECT id, dt, temp, lead(dt) OVER city AS next_dt, lead(temp) OVER city AS next_temp
    FROM {{distinct_readings}}
    WHERE temp IS NOT NULL
    WINDOW city AS (PARTITION BY id ORDER BY dt)
)
SELECT id, to_timestamp(dt) AS ts, temp, false AS interpolated FROM readings WHERE dt % 3600 = 0
UNION ALL
SELECT id, to_timestamp(h), temp + (next_temp - temp) * (h - dt) / (next_dt - dt), true
FROM (SELECT * FROM readings WHERE next_dt - dt <= 21600),
     unnest(range(dt - dt % 3600 + 3600, next_dt, 3600)) AS hours(h)
