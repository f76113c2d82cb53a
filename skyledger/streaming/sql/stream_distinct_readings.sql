SELECT DISTINCT id, dt,
       p.main.temp AS temp, p.main.humidity AS humidity, p.main.pressure AS pressure
FROM landed_payloads AS p
WHERE id IS NOT NULL AND dt IS NOT NULL
