WITH encoded AS (
    SELECT location_id, [
        replace(replace(replace(url_encode(value), '%20', '+'), '%2A', '*'), '~', '%7E')
        FOR value IN [city, state_code, country_code, units, lang]
    ] AS v
    FROM locations
)
SELECT location_id, endpoint,
       concat(endpoint, '?q=', v[1], ',' || v[2], ',' || v[3], '&units=' || v[4], '&lang=' || v[5])
           AS request
FROM encoded, (VALUES ('weather'), ('forecast')) AS endpoints(endpoint)
