-- Means per city and the date that dt_txt begins with.
SELECT name, try_cast(left(dt_txt, 10) AS DATE) AS date,
       round(100 * sum(temp::DECIMAL(18, 6)) / count(temp)) / 100 AS daily_avg_temp,
       round(100 * sum(humidity) / count(humidity)) / 100 AS daily_avg_humidity
FROM forecast_history
WHERE regexp_matches(dt_txt, '^\d{4}-\d\d-\d\d')
GROUP BY ALL
