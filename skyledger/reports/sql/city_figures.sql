-- The figures that cities are ranked by. Each is one division of exact sums, so halves stay halves.
WITH totals AS (
    SELECT name,
           sum(temp::DECIMAL(18, 6)) AS temp_sum, count(temp) AS temps,
           sum(temp_max::DECIMAL(18, 6)) AS max_sum, count(temp_max) AS maxes,
           sum(temp_min::DECIMAL(18, 6)) AS min_sum, count(temp_min) AS mins,
           sum(humidity) AS humidity_sum, count(humidity) AS humidities
    FROM {{period_history}}
    GROUP BY name
)
SELECT name,
       (100 * max_sum) / (100 * maxes) AS mean_temp_max,
       (100 * min_sum) / (100 * mins) AS mean_temp_min,
       round(100 * temp_sum / temps) / 100 AS temp,
       round(100 * humidity_sum / humidities) / 100 AS humidity,
       round(1000 * (max_sum * mins - min_sum * maxes) / (maxes * mins)) / 1000 AS dif_temp
FROM totals
