SELECT id, dt, reply_id, name, d.main.temp AS temp, d.main.humidity AS humidity,
       weather[1].main AS main_weather
FROM {{current_documents}} AS d
WHERE id IS NOT NULL AND dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt DESC, fetched_at DESC, reply_id DESC) = 1
