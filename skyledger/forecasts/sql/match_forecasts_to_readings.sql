SELECT f.city_id, f.issued_at, f.dt, f.temp AS forecast_temp,
       r.dt AS observed_dt, r.temp AS observed_temp
FROM {{distinct_forecasts}} AS f
LEFT JOIN raw_readings AS r
    ON r.id = f.city_id AND r.dt BETWEEN f.dt - 5400 AND f.dt + 5400 AND r.temp BETWEEN -90 AND 60
QUALIFY row_number() OVER (
    PARTITION BY f.city_id, f.issued_at, f.dt ORDER BY abs(r.dt - f.dt), r.dt, r.temp DESC
) = 1
