WITH winds AS (
    SELECT id, speed,
           CASE
               WHEN speed < 0.5 THEN 'calm'
               WHEN deg BETWEEN 0 AND 360
                   THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(deg / 45)::INT + 1]
           END AS sector
    FROM {{distinct_readings}}
    WHERE speed >= 0
)
SELECT id, sector, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY id) AS share,
       avg(speed) AS mean_speed, max(speed) AS max_speed
FROM winds
WHERE sector IS NOT NULL
GROUP BY id, sector
