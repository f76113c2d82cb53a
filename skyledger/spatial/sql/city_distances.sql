-- The great-circle distance between every two cities, by brute force.
WITH cities AS {{city_positions}}
SELECT a.id, b.id AS other,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
       ))) AS km
FROM cities AS a JOIN cities AS b ON a.id <> b.id
