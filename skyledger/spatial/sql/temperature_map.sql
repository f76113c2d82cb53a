WITH reached AS (
    SELECT id, y / 2 AS grid_lat, x / 2 AS grid_lon,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(y / 2 - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(y / 2)) * sin(radians(x / 2 - lon) / 2) ^ 2
           ))) AS km
    FROM {{city_positions}}
    JOIN range(-179, 180) AS grid_rows(y) ON abs(y / 2 - lat) < 1,
         range(-360, 360) AS grid_columns(x)
)
SELECT date, grid_lat, grid_lon, count(*) AS cities,
       sum(temp / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS temp
FROM reached JOIN {{day_temperatures}} USING (id)
WHERE km <= 50
GROUP BY ALL
