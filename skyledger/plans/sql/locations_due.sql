SELECT f.feed, l.location_id, city, state_code, country_code, units, lang,
       max(fetched_at) AS last_served_at
FROM locations AS l
JOIN (VALUES ('current', 1), ('forecast', 5)) AS f(feed, max_days) ON true
LEFT JOIN {{usable_replies}} AS r
    ON r.feed = f.feed AND r.location_id = l.location_id
    AND fetched_at <= TIMESTAMPTZ '2023-12-09 00:00:00+00'
GROUP BY f.feed, max_days, l.location_id, city, state_code, country_code, units, lang
HAVING coalesce(epoch(DATE '2023-12-09') - epoch(max(fetched_at)) >= max_days * 86400, true)
