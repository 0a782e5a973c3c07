WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
  FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY count(*) OVER ahead = 5 OR place = 1),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle)
  GROUP BY ALL),
links AS MATERIALIZED (
  SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, at_id) AS (
  SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reached JOIN links ON one = at_id)
SELECT doc_id, n_shingles, min(at_id) AS component_id, min(at_id) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
