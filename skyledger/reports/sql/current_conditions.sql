WITH newest AS (
    SELECT *
    FROM {{current_documents}} SEMI JOIN locations USING (location_id)
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, reply_id DESC) = 1
)
SELECT location_id, name, make_timestamp(d.dt * 1000000)::VARCHAR AS dt,
       d.main.temp AS temp, d.main.temp_max AS temp_max, d.main.temp_min AS temp_min, w.main AS main
FROM newest AS d, unnest(d.weather) AS conditions(w)
