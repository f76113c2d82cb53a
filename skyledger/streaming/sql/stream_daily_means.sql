SELECT name, make_timestamp(dt * 1000000)::DATE AS date,
       count(*) AS row_count, count(*) FILTER (main = 'Rain') AS rain_rows,
       round(100 * sum(temp::DECIMAL(18, 6)) / count(temp)) / 100 AS daily_avg_temp,
       round(100 * sum(humidity) / count(humidity)) / 100 AS daily_avg_humidity
FROM forecast_history
WHERE dt IS NOT NULL
GROUP BY ALL
