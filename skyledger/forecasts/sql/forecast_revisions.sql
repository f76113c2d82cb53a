WITH steps AS (
    SELECT *, abs(temp - lag(temp) OVER slot) AS change, rainy <> lag(rainy) OVER slot AS flipped
    FROM {{distinct_forecasts}}
    WHERE temp IS NOT NULL
    WINDOW slot AS (PARTITION BY city_id, dt ORDER BY issued_at)
)
SELECT city_id, dt, count(*) AS issues,
       first(temp ORDER BY issued_at) AS first_temp, last(temp ORDER BY issued_at) AS last_temp,
       max(change) AS largest_change, count(*) FILTER (flipped) AS rain_flips
FROM steps
GROUP BY city_id, dt
HAVING count(*) >= 2
