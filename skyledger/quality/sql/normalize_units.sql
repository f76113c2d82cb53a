WITH scales(source_units, zero, degree, metres) AS (VALUES
    ('metric', 0, 1, 1), ('imperial', 32, 1.8, 0.44704), ('standard', 273.15, 1, 1)
)
SELECT reply_id, id, dt, source_units,
       (d.main.temp - zero) / degree AS temp,
       (d.main.temp_max - zero) / degree AS temp_max,
       (d.main.temp_min - zero) / degree AS temp_min,
       (d.main.feels_like - zero) / degree AS feels_like,
       d.wind.speed * metres AS speed
FROM {{current_documents}} AS d
JOIN locations USING (location_id)
JOIN scales ON source_units = if(units IN ('metric', 'imperial'), units, 'standard')
