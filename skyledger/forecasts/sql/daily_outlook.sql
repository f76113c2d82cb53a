WITH slots AS (
    SELECT * FROM {{distinct_forecasts}}
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY city_id, dt)
)
SELECT city_id, make_timestamp(dt * 1000000)::DATE AS date, count(*) AS slots,
       min(temp_min) AS low, max(temp_max) AS high, sum(coalesce(rain_3h, 0)) AS rain_mm,
       max(pop) AS max_pop, max(gust) AS max_gust
FROM slots
GROUP BY ALL
