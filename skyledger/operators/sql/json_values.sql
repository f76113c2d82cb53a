-- The path and kind of every value in those objects.
SELECT feed, reply_id, fetched_at,
       replace(regexp_replace(substr(t.fullkey, 3), '\[\d+\]', '[]', 'g'), '"', '') AS path,
       CASE t.type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'DOUBLE' THEN 'fraction'
           WHEN 'BIGINT' THEN 'integer'
           WHEN 'UBIGINT' THEN 'integer'
           ELSE lower(t.type)
       END AS kind
FROM {{json_objects}}, json_tree(body) AS t
WHERE t.fullkey <> '$'
