WITH tallies AS (
    SELECT location_id, id, count(*) AS n
    FROM {{current_documents}}
    WHERE id IS NOT NULL
    GROUP BY ALL
),
elected AS (
    SELECT location_id, first(id ORDER BY n DESC, id) AS city_id,
           coalesce(sum(n), 0)::BIGINT AS votes, count(id) AS candidates
    FROM locations LEFT JOIN tallies USING (location_id)
    GROUP BY location_id
)
SELECT *,
       (SELECT min(o.location_id) FROM elected AS o
        WHERE o.city_id = e.city_id AND o.location_id < e.location_id) AS duplicate_of
FROM elected AS e
