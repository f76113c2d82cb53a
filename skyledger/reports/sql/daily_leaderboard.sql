WITH cities AS (
    SELECT country, make_timestamp(dt * 1000000)::DATE AS date, city_id,
           round(100 * sum(temp::DECIMAL(18, 6)) / count(*)) / 100 AS mean_temp
    FROM forecast_history
    WHERE city_id IS NOT NULL AND dt IS NOT NULL AND temp IS NOT NULL
    GROUP BY ALL
)
SELECT country, date, side,
       row_number() OVER (
           PARTITION BY country, date, side ORDER BY mean_temp * direction, city_id
       )::INT AS place,
       city_id, mean_temp
FROM cities, (VALUES ('hottest', -1), ('coldest', 1)) AS sides(side, direction)
QUALIFY place <= 3
