WITH errors AS (
    SELECT country, dt * 1000000 - epoch_us(issued_at) AS lead_micros,
           forecast_temp - observed_temp AS error
    FROM {{match_forecasts_to_readings}} JOIN {{distinct_forecasts}} USING (city_id, issued_at, dt)
)
SELECT country, (lead_micros // 86400000000)::INT AS lead_days, count(*) AS pairs,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors
WHERE error IS NOT NULL AND lead_micros >= 0
GROUP BY ALL
