WITH RECURSIVE wet AS (
    SELECT DISTINCT date, id
    FROM {{distinct_readings}} SEMI JOIN {{city_positions}} USING (id)
    WHERE rainy
),
links AS MATERIALIZED (
    SELECT date, d.id, d.other
    FROM {{city_distances}} AS d JOIN wet ON wet.id = d.other
    WHERE km <= 50
),
reach(date, id, member) AS (
    SELECT date, id, id FROM wet
    UNION
    SELECT r.date, r.id, l.other
    FROM reach AS r JOIN links AS l ON l.date = r.date AND l.id = r.member
)
SELECT date, id, min(member) AS area_id, count(*) AS area_cities FROM reach GROUP BY ALL
