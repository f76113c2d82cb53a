WITH landed AS (
    SELECT id, dt, max(p.main.temp) AS temp, bool_or(coalesce(len(weather), 0) > 0) AS loadable
    FROM landed_payloads AS p
    WHERE id IS NOT NULL AND dt IS NOT NULL
    GROUP BY id, dt
)
SELECT make_timestamp(coalesce(l.dt, r.dt) * 1000000)::DATE AS date,
       count(*) FILTER (l.id = r.id AND l.temp IS NOT DISTINCT FROM r.temp) AS agreeing,
       count(*) FILTER (l.id = r.id AND l.temp IS DISTINCT FROM r.temp) AS differing,
       count(*) FILTER (l.id IS NULL) AS raw_only,
       count(*) FILTER (r.id IS NULL AND loadable) AS waiting,
       count(*) FILTER (r.id IS NULL AND NOT loadable) AS unloadable
FROM landed AS l FULL JOIN {{distinct_readings}} AS r ON l.id = r.id AND l.dt = r.dt
GROUP BY 1
