-- The same from plausible readings only, for the days of the report period.
SELECT id, date, avg(temp) AS temp
FROM {{distinct_readings}} AS r
WHERE r.temp BETWEEN -90 AND 60 AND date BETWEEN DATE '2023-10-31' AND DATE '2023-11-29'
GROUP BY ALL
