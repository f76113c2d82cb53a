SELECT id, dt,
       last(r.temp IGNORE NULLS) OVER recent AS temp,
       last(r.humidity IGNORE NULLS) OVER recent AS humidity,
       last(r.pressure IGNORE NULLS) OVER recent AS pressure,
       (r.temp IS NULL AND count(r.temp) OVER recent > 0)::INT
           + (r.humidity IS NULL AND count(r.humidity) OVER recent > 0)::INT
           + (r.pressure IS NULL AND count(r.pressure) OVER recent > 0)::INT AS filled
FROM {{distinct_readings}} AS r
WINDOW recent AS (PARTITION BY id ORDER BY dt RANGE 86400 PRECEDING)
