SELECT r.id, r.dt, f.dt AS slot_dt, f.issued_at, r.temp AS observed_temp, f.temp AS forecast_temp
FROM {{distinct_readings}} AS r
JOIN forecast_history AS f ON f.city_id = r.id AND f.dt = (r.dt + 5400) // 10800 * 10800
WHERE f.temp IS NOT NULL AND epoch_us(f.issued_at) < f.dt * 1000000
QUALIFY row_number() OVER (PARTITION BY r.id, r.dt ORDER BY f.issued_at DESC, f.temp DESC) = 1
    AND abs(r.temp::DECIMAL(18, 6) - f.temp::DECIMAL(18, 6)) > 5
