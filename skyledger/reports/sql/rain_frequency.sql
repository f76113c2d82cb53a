SELECT name, count(*) AS rain_rows, count(DISTINCT date) AS rainy_days,
       rank() OVER (ORDER BY count(DISTINCT date) DESC) AS rain_rank
FROM {{period_history}}
WHERE main = 'Rain'
GROUP BY name
