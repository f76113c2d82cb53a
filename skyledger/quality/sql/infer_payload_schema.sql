SELECT feed, path, kind, count(DISTINCT reply_id) AS documents,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {{json_values}}
GROUP BY ALL
