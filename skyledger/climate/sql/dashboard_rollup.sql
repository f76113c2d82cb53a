SELECT CASE grouping(country, id, week_start)
           WHEN 0 THEN 'city_week' WHEN 2 THEN 'country_week' WHEN 3 THEN 'country'
           WHEN 6 THEN 'week' ELSE 'total'
       END AS level,
       country, id, week_start, count(*) AS readings, count(*) FILTER (rainy) AS rainy_readings,
       count(DISTINCT id) AS cities, avg(temp) AS mean_temp
FROM (SELECT *, date_trunc('week', date)::DATE AS week_start FROM {{distinct_readings}})
GROUP BY GROUPING SETS ((country, id, week_start), (country, week_start), country, week_start, ())
HAVING count(*) > 0
