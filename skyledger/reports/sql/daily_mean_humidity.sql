SELECT name, date, daily_avg_humidity
FROM {{written_day_means}}
WHERE date BETWEEN DATE '2023-10-31' AND DATE '2023-11-06'
ORDER BY name NULLS FIRST, date
