SELECT first(name ORDER BY humidity DESC, name NULLS LAST) AS high_city,
       max(humidity) AS high_humidity,
       first(name ORDER BY humidity, name NULLS LAST) AS low_city,
       min(humidity) AS low_humidity
FROM {{city_figures}}
WHERE humidity IS NOT NULL
HAVING count(*) > 0
