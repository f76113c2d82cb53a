WITH replies AS (
    SELECT 'current' AS feed, * FROM current_replies
    UNION
    SELECT 'forecast' AS feed, * FROM forecast_replies
),
objects AS (SELECT feed, reply_id, true AS is_object FROM {{json_objects}}),
usable AS (
    SELECT feed, reply_id,
           len(CASE feed
               WHEN 'current' THEN json_extract(body, '$.weather[*]')
               ELSE json_extract(body, '$.list[*].weather[*]')
           END) AS conditions
    FROM {{usable_replies}}
)
SELECT feed, reply_id, location_id, status,
       CASE
           WHEN status IS NULL THEN 'no_reply'
           WHEN status <> 200 THEN 'http_error'
           WHEN coalesce(body, '') = '' THEN 'empty_body'
           WHEN is_object IS NULL THEN 'malformed'
           WHEN conditions IS NULL THEN 'mistyped'
           WHEN conditions = 0 THEN 'no_conditions'
       END AS reason
FROM replies LEFT JOIN objects USING (feed, reply_id) LEFT JOIN usable USING (feed, reply_id)
WHERE reason IS NOT NULL
