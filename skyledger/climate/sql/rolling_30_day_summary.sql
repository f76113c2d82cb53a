WITH readings AS {{distinct_readings}}
SELECT d.id, d.date, avg(r.temp) FILTER (r.date = d.date) AS day_temp,
       avg(r.temp) AS mean_temp, min(r.temp) AS min_temp, max(r.temp) AS max_temp,
       count(DISTINCT r.date) AS days_with_data,
       count(DISTINCT r.date) FILTER (r.rainy) AS rainy_days
FROM (SELECT DISTINCT id, date FROM readings) AS d
JOIN readings AS r ON r.id = d.id AND r.date BETWEEN d.date - 29 AND d.date
GROUP BY d.id, d.date
