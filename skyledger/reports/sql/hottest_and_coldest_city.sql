SELECT first(name ORDER BY temp DESC, name NULLS LAST) AS high_city, max(temp) AS high_temp,
       first(name ORDER BY temp, name NULLS LAST) AS low_city, min(temp) AS low_temp
FROM {{city_figures}}
WHERE temp IS NOT NULL
HAVING count(*) > 0
