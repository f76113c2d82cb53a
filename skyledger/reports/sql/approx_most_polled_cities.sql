SELECT city_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM forecast_history
WHERE city_id IS NOT NULL
GROUP BY city_id
QUALIFY estimated_rows * 100 >= total_rows
