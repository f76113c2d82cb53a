SELECT name, date, daily_avg_temp
FROM {{written_day_means}}
WHERE date BETWEEN DATE '2023-10-31' AND DATE '2023-11-30'
ORDER BY name NULLS FIRST, date
