WITH touched AS (
    SELECT DISTINCT id, make_timestamp(dt * 1000000)::DATE AS date, true AS later
    FROM raw_readings
    WHERE loaded_at >= TIMESTAMPTZ '2023-11-30 00:00:00+00'
)
SELECT id, date, count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp,
       avg(temp) AS mean_temp, later IS NOT NULL AS refreshed
FROM {{distinct_readings}} LEFT JOIN touched USING (id, date)
GROUP BY ALL
