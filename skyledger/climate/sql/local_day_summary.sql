WITH readings AS (
    SELECT *, make_timestamp((dt + coalesce(timezone, 0)) * 1000000)::DATE AS local_date
    FROM {{distinct_readings}}
),
prevailing AS (
    SELECT id, local_date, main AS main_weather
    FROM readings JOIN raw_readings USING (id, dt)
    WHERE main IS NOT NULL
    GROUP BY id, local_date, main
    QUALIFY row_number() OVER (
        PARTITION BY id, local_date ORDER BY count(DISTINCT dt) DESC, main
    ) = 1
)
SELECT id, local_date, count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp,
       avg(temp) AS mean_temp, avg(humidity) AS mean_humidity, main_weather
FROM readings LEFT JOIN prevailing USING (id, local_date)
GROUP BY ALL
