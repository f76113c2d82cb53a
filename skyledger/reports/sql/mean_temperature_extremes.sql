WITH cities AS {{city_figures}}
SELECT *
FROM (
    SELECT name AS high_city, mean_temp_max AS high_mean_temp_max
    FROM cities WHERE mean_temp_max IS NOT NULL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 1
), (
    SELECT name AS low_city, mean_temp_min AS low_mean_temp_min
    FROM cities WHERE mean_temp_min IS NOT NULL ORDER BY 2, 1 NULLS LAST LIMIT 1
)
