WITH covered AS (
    SELECT DISTINCT city_id, date, 1 AS present FROM {{period_history}} WHERE temp IS NOT NULL
),
calendar AS (
    SELECT city_id, DATE '2023-10-31' + n::INT AS date
    FROM (SELECT DISTINCT city_id FROM forecast_history WHERE city_id IS NOT NULL),
         range(30) AS offsets(n)
),
days AS (
    SELECT *, count(present) OVER (PARTITION BY city_id ORDER BY date) AS covered_so_far
    FROM calendar LEFT JOIN covered USING (city_id, date)
),
stretches AS (
    SELECT city_id, covered_so_far, count(*) FILTER (present IS NULL) AS missing,
           min(date) FILTER (present IS NULL) AS first_missing
    FROM days
    GROUP BY ALL
)
SELECT city_id, max(covered_so_far)::INT AS covered_days,
       (count(*) FILTER (missing > 0))::INT AS gaps, max(missing)::INT AS longest_gap_days,
       min(first_missing) AS first_missing
FROM stretches
GROUP BY city_id
