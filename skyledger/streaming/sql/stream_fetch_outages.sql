WITH replies AS (
    SELECT *, count(*) FILTER (status = 200) OVER place AS successes,
           lead(fetched_at) OVER place AS next_at, row_number() OVER place AS n
    FROM (SELECT DISTINCT reply_id, location_id, fetched_at, status FROM current_replies)
    WINDOW place AS (PARTITION BY location_id ORDER BY fetched_at, reply_id)
)
SELECT location_id, first(reply_id ORDER BY n) AS first_reply_id, min(fetched_at) AS started_at,
       count(*) AS failures, last(next_at ORDER BY n) AS recovered_at
FROM replies
WHERE status IS DISTINCT FROM 200
GROUP BY location_id, successes
HAVING count(*) >= 3
