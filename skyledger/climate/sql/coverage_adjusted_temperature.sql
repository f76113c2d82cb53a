WITH RECURSIVE fit(iteration, id, country, date, temp, level, effect) AS (
    SELECT 0, id, country, date, temp, NULL::DOUBLE, 0::DOUBLE
    FROM {{plausible_period_days}}
    JOIN (SELECT id, max(country) AS country FROM raw_readings GROUP BY id) USING (id)
    UNION ALL
    SELECT iteration + 1, id, country, date, temp, refitted,
           avg(temp - refitted) OVER (PARTITION BY country, date)
    FROM (SELECT *, avg(temp - effect) OVER (PARTITION BY id) AS refitted FROM fit)
    WHERE iteration < 10
)
SELECT id, country, count(*) AS days_with_data, avg(temp) AS plain_temp, max(level) AS adjusted_temp
FROM fit
WHERE iteration = 10
GROUP BY id, country
