SELECT id AS city_id, to_timestamp(dt) AS ts, 'observed' AS source, temp, humidity,
       NULL::DOUBLE AS pop, NULL::TIMESTAMPTZ AS issued_at
FROM {{distinct_readings}}
WHERE dt <= epoch(DATE '2023-11-30')
UNION ALL
SELECT city_id, to_timestamp(dt), 'forecast', temp, humidity, pop, issued_at
FROM {{distinct_forecasts}}
WHERE dt > epoch(DATE '2023-11-30') AND issued_at <= TIMESTAMPTZ '2023-11-30 00:00:00+00'
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY city_id, dt)
