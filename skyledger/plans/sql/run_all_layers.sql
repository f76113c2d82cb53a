SELECT name AS city, make_timestamp(dt * 1000000)::DATE AS date,
       count(*) AS row_count, count(*) FILTER (w.main = 'Rain') AS rain_rows,
       round(100 * sum(d.main.temp::DECIMAL(18, 6)) / count(d.main.temp)) / 100 AS daily_avg_temp,
       round(100 * sum(d.main.humidity) / count(d.main.humidity)) / 100 AS daily_avg_humidity
FROM {{current_documents}} AS d, unnest(d.weather) AS conditions(w)
WHERE dt IS NOT NULL AND location_id IN (SELECT location_id FROM locations)
GROUP BY ALL
