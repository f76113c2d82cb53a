-- The JSON objects in which no declared number, struct or array has another kind.
WITH declared(feed, pattern, kinds) AS (VALUES
    ('current', 'coord|main|clouds|wind|sys|weather\[\]', ['object']),
    ('current', 'weather', ['array']),
    ('current', 'id|cod|dt|timezone|visibility|weather\[\]\.id', ['integer']),
    ('current', 'main\.(humidity|pressure|sea_level|grnd_level)', ['integer']),
    ('current', 'clouds\.all|wind\.deg|sys\.(id|sunrise|sunset)', ['integer']),
    ('current', 'main\.(temp|temp_max|temp_min|feels_like)', ['integer', 'fraction']),
    ('current', 'coord\.(lon|lat)|wind\.(speed|gust)', ['integer', 'fraction']),
    ('forecast', 'city|city\.coord|list\[\]', ['object']),
    ('forecast', 'list\[\]\.(main|rain|sys|clouds|wind|weather\[\])', ['object']),
    ('forecast', 'list|list\[\]\.weather', ['array']),
    ('forecast', 'city\.(id|population|timezone|sunrise|sunset)', ['integer']),
    ('forecast', 'list\[\]\.(dt|visibility|clouds\.all|wind\.deg|weather\[\]\.id)', ['integer']),
    ('forecast', 'list\[\]\.main\.(humidity|pressure|sea_level|grnd_level)', ['integer']),
    ('forecast', 'city\.coord\.(lon|lat)', ['integer', 'fraction']),
    ('forecast', 'list\[\]\.(pop|rain\.3h|wind\.(gust|speed))', ['integer', 'fraction']),
    ('forecast', 'list\[\]\.main\.(temp(_max|_min|_kf)?|feels_like)', ['integer', 'fraction'])
),
mistyped AS (
    SELECT feed, reply_id
    FROM (SELECT DISTINCT feed, reply_id, path, kind FROM {{json_values}})
    JOIN declared USING (feed)
    WHERE kind <> 'null' AND NOT list_contains(kinds, kind) AND regexp_full_match(path, pattern)
)
SELECT * FROM {{json_objects}} ANTI JOIN mistyped USING (feed, reply_id)
