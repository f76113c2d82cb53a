WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS w
  FROM documents),
shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, unnest(list_transform(
    range(greatest(len(w) - 3, 1)), lambda i: concat_ws(' ', w[i + 1], w[i + 2], w[i + 3], w[i + 4])))
    AS shingle
  FROM words WHERE len(w) > 0),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
  SELECT a.doc_id, b.doc_id AS other, count(*) AS n
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
  SELECT s.doc_id, s.other FROM shared s
  JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = s.other
  WHERE 100 * s.n >= 85 * (a.n + b.n - s.n)),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT d.doc_id, coalesce(s.n, 0) AS n_shingles,
  (SELECT min(other) FROM reached r WHERE r.doc_id = d.doc_id) AS component_id,
  (SELECT count(*) FROM links l WHERE l.doc_id = d.doc_id) AS n_links
FROM documents d LEFT JOIN sizes s USING (doc_id)
