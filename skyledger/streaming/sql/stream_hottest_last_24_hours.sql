WITH readings AS (
    SELECT p.sys.country AS country, id, p.main.temp AS temp,
           to_timestamp((dt // 21600 - back) * 21600) AS window_start
    FROM landed_payloads AS p, range(4) AS steps(back)
    WHERE id IS NOT NULL AND dt IS NOT NULL AND p.main.temp BETWEEN -90 AND 60
)
SELECT country, window_start,
       max(temp) AS max_temp, first(id ORDER BY temp DESC, id) AS hottest_id,
       min(temp) AS min_temp, first(id ORDER BY temp, id) AS coldest_id
FROM readings
GROUP BY ALL
