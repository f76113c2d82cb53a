WITH days AS (
    SELECT id, date, avg(temp) AS mean_temp
    FROM {{distinct_readings}}
    WHERE temp BETWEEN -90 AND 60 AND dt > 0
    GROUP BY ALL
)
SELECT id, date_trunc('week', date)::DATE AS week_start, count(*) AS days_with_data,
       sum(greatest(18 - mean_temp, 0)) AS heating, sum(greatest(mean_temp - 18, 0)) AS cooling
FROM days
GROUP BY ALL
