-- The distinct status-200 replies of both feeds whose body is one JSON object.
SELECT *
FROM (
    SELECT 'current' AS feed, * FROM current_replies
    UNION
    SELECT 'forecast' AS feed, * FROM forecast_replies
)
WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
