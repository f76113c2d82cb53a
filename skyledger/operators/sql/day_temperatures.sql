-- Each city's mean temperature per UTC day.
SELECT id, date, avg(temp) AS temp FROM {{distinct_readings}} WHERE temp IS NOT NULL GROUP BY ALL
