SELECT city_id, dt, issued_at, count(*) OVER slot AS issues,
       temp, temp_max, temp_min, humidity, pop, conditions
FROM {{distinct_forecasts}}
WINDOW slot AS (PARTITION BY city_id, dt)
QUALIFY issued_at = max(issued_at) OVER slot
