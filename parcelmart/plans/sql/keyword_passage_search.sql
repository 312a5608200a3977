-- Five best passages of the whole pool for every question by keyword score.
WITH e AS (
  SELECT query_id, generate_subscripts(contexts, 1) AS pos, unnest(contexts) AS c FROM qa_sample
), p AS (
  SELECT c.passage_id AS id, c.title AS title, c.text AS text FROM e WHERE c.passage_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.passage_id ORDER BY query_id, pos) = 1
), w AS (
  SELECT id, list_concat(regexp_extract_all(lower(coalesce(title, '')), '[\p{L}\p{N}]+'), regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+')) AS w FROM p
), s AS (SELECT count(*) AS n, avg(len(w)) AS m FROM w),
t AS (SELECT id, len AS l, word, count(*) AS f FROM (SELECT id, len(w) AS len, unnest(w) AS word FROM w) GROUP BY ALL),
d AS (SELECT word, count(*) AS n FROM t GROUP BY word),
q AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}]+')) AS word FROM qa_sample),
r AS (
  SELECT query_id, id, round(sum(ln(1 + (s.n - d.n + 0.5) / (d.n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / m))), 6) AS score
  FROM q JOIN t USING (word) JOIN d USING (word), s GROUP BY query_id, id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS INTEGER) AS rank, id AS passage_id, score,
       EXISTS (SELECT 1 FROM e WHERE e.query_id = r.query_id AND e.c.passage_id = r.id AND e.c.is_gold) AS is_gold
FROM r QUALIFY rank <= 5
