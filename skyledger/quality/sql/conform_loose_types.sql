WITH fields AS (
    SELECT reply_id,
           json_extract(body, [
               '$.id', '$.dt', '$.visibility', '$.main.humidity', '$.main.pressure'
           ]) AS whole,
           json_extract(body, ['$.main.temp', '$.main.temp_max', '$.main.temp_min']) AS fractional
    FROM {{json_objects}}
    WHERE feed = 'current'
),
texts AS (
    SELECT reply_id,
           list_count([v ->> '$' FOR v IN whole || fractional]) AS present,
           [CASE WHEN regexp_full_match(v ->> '$', '-?\d+') THEN v ->> '$' END FOR v IN whole] AS i,
           [
               CASE WHEN json_type(v) = 'DOUBLE' OR regexp_full_match(v ->> '$', '-?\d+(\.\d+)?')
                   THEN v ->> '$' END
               FOR v IN fractional
           ] AS d
    FROM fields
)
SELECT reply_id, try_cast(i[1] AS BIGINT) AS id, try_cast(i[2] AS BIGINT) AS dt,
       try_cast(i[3] AS INT) AS visibility,
       d[1]::DOUBLE AS temp, d[2]::DOUBLE AS temp_max, d[3]::DOUBLE AS temp_min,
       try_cast(i[4] AS INT) AS humidity, try_cast(i[5] AS INT) AS pressure,
       (present - list_count([id, dt, visibility, humidity, pressure]) - list_count(d))::INT
           AS lost_fields
FROM texts
