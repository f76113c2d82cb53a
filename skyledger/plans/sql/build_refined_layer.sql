WITH cities AS {{city_figures}},
candidates(headline, name, value, direction) AS (
    SELECT 'highest_max', name, mean_temp_max, -1 FROM cities
    UNION ALL SELECT 'lowest_min', name, mean_temp_min, 1 FROM cities
    UNION ALL SELECT 'hottest', name, temp, -1 FROM cities
    UNION ALL SELECT 'coldest', name, temp, 1 FROM cities
    UNION ALL SELECT 'most_humid', name, humidity, -1 FROM cities
    UNION ALL SELECT 'least_humid', name, humidity, 1 FROM cities
    UNION ALL SELECT 'most_variable', name, dif_temp, -1 FROM cities
    UNION ALL SELECT 'least_variable', name, dif_temp, 1 FROM cities
    UNION ALL SELECT 'rainiest', name, rain_rows, -1 FROM {{rain_frequency}}
    UNION ALL SELECT 'widest_spread', name, temp_spread, -1 FROM {{widest_temperature_spread}}
)
SELECT headline, name, value
FROM candidates
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY headline ORDER BY value * direction, name NULLS LAST) = 1
