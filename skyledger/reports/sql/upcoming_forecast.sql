WITH newest AS (
    SELECT *
    FROM {{forecast_documents}} SEMI JOIN locations USING (location_id)
    WHERE fetched_at <= TIMESTAMPTZ '2023-12-07 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, reply_id DESC) = 1
)
SELECT location_id, d.city.name AS name, s.main.temp AS temp, w.main AS main,
       make_timestamp(s.dt * 1000000)::VARCHAR AS date
FROM newest AS d, unnest(d.list) AS slots(s), unnest(s.weather) AS conditions(w)
WHERE s.dt BETWEEN epoch(DATE '2023-12-07') AND epoch(DATE '2023-12-14')
ORDER BY name NULLS FIRST, date
