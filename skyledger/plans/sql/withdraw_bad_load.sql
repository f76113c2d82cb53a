WITH marked AS (
    SELECT name AS city, make_timestamp(dt * 1000000)::DATE AS date, temp::DECIMAL(18, 6) AS temp,
           make_timestamp(epoch_us(loaded_at))::DATE <> DATE '2023-11-18' AS stays
    FROM raw_readings
    WHERE dt IS NOT NULL
)
SELECT city, date, count(*) AS old_row_count,
       round(100 * sum(temp) / count(temp)) / 100 AS old_avg_temp,
       count(*) FILTER (stays) AS row_count,
       round(100 * sum(temp) FILTER (stays) / count(temp) FILTER (stays)) / 100 AS daily_avg_temp
FROM marked
GROUP BY ALL
