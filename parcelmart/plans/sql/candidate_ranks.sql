-- Rank of each candidate per model and query by score descending.
WITH e AS (
  SELECT query_id, query_vec_a, query_vec_b, unnest(contexts) AS c, unnest(range(0, CAST(len(contexts) AS BIGINT))) AS pos FROM qa_sample
), sc AS (
  SELECT 'a' AS model, query_id, pos, c.passage_id AS passage_id, c.title AS title, c.is_gold AS is_gold, CASE WHEN query_vec_a IS NULL OR c.vec_a IS NULL OR len(query_vec_a) = 0 OR len(query_vec_a) <> len(c.vec_a) THEN NULL WHEN list_dot_product(CAST(query_vec_a AS DOUBLE[]), CAST(query_vec_a AS DOUBLE[])) > 0 AND list_dot_product(CAST(c.vec_a AS DOUBLE[]), CAST(c.vec_a AS DOUBLE[])) > 0 THEN list_dot_product(CAST(query_vec_a AS DOUBLE[]), CAST(c.vec_a AS DOUBLE[])) / (sqrt(list_dot_product(CAST(query_vec_a AS DOUBLE[]), CAST(query_vec_a AS DOUBLE[]))) * sqrt(list_dot_product(CAST(c.vec_a AS DOUBLE[]), CAST(c.vec_a AS DOUBLE[])))) END AS score FROM e
  UNION ALL
  SELECT 'b' AS model, query_id, pos, c.passage_id, c.title, c.is_gold, CASE WHEN query_vec_b IS NULL OR c.vec_b IS NULL OR len(query_vec_b) = 0 OR len(query_vec_b) <> len(c.vec_b) THEN NULL WHEN list_dot_product(CAST(query_vec_b AS DOUBLE[]), CAST(query_vec_b AS DOUBLE[])) > 0 AND list_dot_product(CAST(c.vec_b AS DOUBLE[]), CAST(c.vec_b AS DOUBLE[])) > 0 THEN list_dot_product(CAST(query_vec_b AS DOUBLE[]), CAST(c.vec_b AS DOUBLE[])) / (sqrt(list_dot_product(CAST(query_vec_b AS DOUBLE[]), CAST(query_vec_b AS DOUBLE[]))) * sqrt(list_dot_product(CAST(c.vec_b AS DOUBLE[]), CAST(c.vec_b AS DOUBLE[])))) END FROM e
), rk AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model, query_id ORDER BY score DESC NULLS LAST, passage_id ASC, pos ASC) AS INTEGER) AS rank FROM sc
)
SELECT model, query_id, passage_id, is_gold, score, rank FROM rk
