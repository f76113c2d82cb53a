WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY feed, location_id ORDER BY fetched_at, reply_id) AS n
    FROM (
        SELECT 'current' AS feed, location_id, fetched_at, reply_id, status FROM current_replies
        UNION
        SELECT 'forecast', location_id, fetched_at, reply_id, status FROM forecast_replies
    )
),
asked AS (
    SELECT location_id, feed,
           CASE WHEN status IS NULL OR status = 429 OR status >= 500 THEN 2 ELSE 1 END AS n
    FROM (SELECT location_id, unnest(['current', 'forecast']) AS feed, 1 AS n FROM locations)
    LEFT JOIN turns USING (location_id, feed, n)
),
answers AS (
    SELECT 'current' AS feed, reply_id, name, dt, d.main.temp AS temp,
           d.main.temp_max AS temp_max, d.main.temp_min AS temp_min, w.main AS main
    FROM {{current_documents}} AS d, unnest(d.weather) AS conditions(w)
    UNION ALL
    SELECT 'forecast', reply_id, d.city.name, s.dt, s.main.temp, NULL, NULL, w.main
    FROM {{forecast_documents}} AS d, unnest(d.list) AS slots(s), unnest(s.weather) AS conditions(w)
    WHERE s.dt BETWEEN epoch(DATE '2023-12-05') AND epoch(DATE '2023-12-12')
)
SELECT location_id, feed, n::INT AS attempts, status, name,
       make_timestamp(dt * 1000000)::VARCHAR AS date, temp, temp_max, temp_min, main
FROM asked LEFT JOIN turns USING (location_id, feed, n) LEFT JOIN answers USING (feed, reply_id)
