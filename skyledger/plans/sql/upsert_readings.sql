WITH stored AS (
    SELECT id, dt, temp, humidity, pressure
    FROM raw_readings
    WHERE id IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, dt ORDER BY loaded_at DESC, temp DESC, humidity DESC, pressure DESC
    ) = 1
),
batch AS (
    SELECT id, dt, p.main.temp AS temp, p.main.humidity AS humidity, p.main.pressure AS pressure
    FROM landed_payloads AS p
    WHERE id IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN batch USING (id, dt)
UNION ALL
SELECT b.*,
       CASE
           WHEN s.id IS NULL THEN 'inserted'
           WHEN s.temp IS DISTINCT FROM b.temp OR s.humidity IS DISTINCT FROM b.humidity
               OR s.pressure IS DISTINCT FROM b.pressure THEN 'updated'
           ELSE 'confirmed'
       END
FROM batch AS b LEFT JOIN stored AS s ON s.id = b.id AND s.dt = b.dt
