WITH days AS (
    SELECT id, date, max(temp) AS high, max(temp) - avg(max(temp)) OVER (PARTITION BY id) AS excess
    FROM {{distinct_readings}}
    WHERE temp BETWEEN -90 AND 60 AND date BETWEEN DATE '2023-10-31' AND DATE '2023-11-29'
    GROUP BY id, date
),
warm AS (
    SELECT *, date - (row_number() OVER (PARTITION BY id ORDER BY date))::INT AS spell
    FROM days
    WHERE round(excess, 6) >= 2
)
SELECT id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS spell_days,
       max(high) AS peak_temp, avg(excess) AS mean_excess
FROM warm
GROUP BY id, spell
HAVING count(*) >= 3
