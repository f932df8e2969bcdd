WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest(list_transform(
           range(1, greatest(len(words) - 3, 1) + 1),
           lambda place: array_to_string(words[place:place + 3], ' '))) AS shingle
  FROM texts
  WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
  SELECT one, other
  FROM (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
  )
  JOIN sizes AS a ON a.doc_id = one
  JOIN sizes AS b ON b.doc_id = other
  WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
  SELECT doc_id, doc_id AS target FROM sizes
  UNION
  SELECT doc_id, other FROM reachable JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY ALL
