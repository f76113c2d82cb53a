-- Each city's last valid position.
SELECT id, lat, lon
FROM raw_readings
WHERE id IS NOT NULL AND dt IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt DESC, lat DESC, lon DESC) = 1
