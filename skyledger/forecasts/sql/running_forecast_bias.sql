WITH slots AS (
    SELECT city_id, dt, forecast_temp - observed_temp AS error
    FROM {{match_forecasts_to_readings}}
    WHERE forecast_temp IS NOT NULL AND epoch_us(issued_at) < dt * 1000000
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY city_id, dt)
)
SELECT city_id, dt, error,
       list_reduce(
           list(error) OVER (PARTITION BY city_id ORDER BY dt), lambda bias, e: 0.9 * bias + 0.1 * e
       ) AS bias
FROM slots
WHERE error IS NOT NULL
