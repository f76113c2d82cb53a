WITH replies AS (
    SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS date,
           if(location_id IN (SELECT location_id FROM locations), location_id, NULL) AS listed
    FROM (
        SELECT 'current' AS feed, * EXCLUDE (body) FROM current_replies
        UNION
        SELECT 'forecast' AS feed, * EXCLUDE (body) FROM forecast_replies
    )
)
SELECT feed, date, count(*) AS replies,
       count(*) FILTER (status = 200) AS ok,
       count(*) FILTER (status = 404) AS not_found,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status IS NULL) AS timeouts,
       count(*) - ok - not_found - throttled - timeouts AS other_errors,
       count(DISTINCT listed) FILTER (status = 200) AS locations_served,
       count(DISTINCT listed) - locations_served AS locations_failed,
       (SELECT count(*) FROM locations) - count(DISTINCT listed) AS locations_unasked
FROM replies
GROUP BY feed, date
