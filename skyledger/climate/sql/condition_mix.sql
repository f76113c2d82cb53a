SELECT id, count(DISTINCT dt) AS readings,
       count(DISTINCT dt) FILTER (label = 'clear') AS clear,
       count(DISTINCT dt) FILTER (label = 'clouds') AS clouds,
       count(DISTINCT dt) FILTER (label = 'drizzle') AS drizzle,
       count(DISTINCT dt) FILTER (label = 'rain') AS rain,
       count(DISTINCT dt) FILTER (label = 'thunderstorm') AS thunderstorm,
       count(DISTINCT dt) FILTER (label = 'snow') AS snow,
       count(DISTINCT dt) FILTER (label = 'mist') AS mist,
       count(DISTINCT dt) FILTER (
           label NOT IN ('clear', 'clouds', 'drizzle', 'rain', 'thunderstorm', 'snow', 'mist')
       ) AS other
FROM (SELECT id, dt, lower(trim(coalesce(main, ''), ' ')) AS label FROM raw_readings)
WHERE id IS NOT NULL AND dt IS NOT NULL
GROUP BY id
