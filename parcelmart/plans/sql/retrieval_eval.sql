-- Two-model comparison over samples with an entity query, with recommendation.
WITH e AS (
  SELECT query_id, query_vec_a, query_vec_b, unnest(contexts) AS c, unnest(range(0, CAST(len(contexts) AS BIGINT))) AS pos FROM qa_sample WHERE len(sub_questions[1].entities) > 0
), sc AS (
  SELECT 'a' AS model, query_id, pos, c.passage_id AS passage_id, c.title AS title, c.is_gold AS is_gold, CASE WHEN query_vec_a IS NULL OR c.vec_a IS NULL OR len(query_vec_a) = 0 OR len(query_vec_a) <> len(c.vec_a) THEN NULL WHEN list_dot_product(CAST(query_vec_a AS DOUBLE[]), CAST(query_vec_a AS DOUBLE[])) > 0 AND list_dot_product(CAST(c.vec_a AS DOUBLE[]), CAST(c.vec_a AS DOUBLE[])) > 0 THEN list_dot_product(CAST(query_vec_a AS DOUBLE[]), CAST(c.vec_a AS DOUBLE[])) / (sqrt(list_dot_product(CAST(query_vec_a AS DOUBLE[]), CAST(query_vec_a AS DOUBLE[]))) * sqrt(list_dot_product(CAST(c.vec_a AS DOUBLE[]), CAST(c.vec_a AS DOUBLE[])))) END AS score FROM e
  UNION ALL
  SELECT 'b' AS model, query_id, pos, c.passage_id, c.title, c.is_gold, CASE WHEN query_vec_b IS NULL OR c.vec_b IS NULL OR len(query_vec_b) = 0 OR len(query_vec_b) <> len(c.vec_b) THEN NULL WHEN list_dot_product(CAST(query_vec_b AS DOUBLE[]), CAST(query_vec_b AS DOUBLE[])) > 0 AND list_dot_product(CAST(c.vec_b AS DOUBLE[]), CAST(c.vec_b AS DOUBLE[])) > 0 THEN list_dot_product(CAST(query_vec_b AS DOUBLE[]), CAST(c.vec_b AS DOUBLE[])) / (sqrt(list_dot_product(CAST(query_vec_b AS DOUBLE[]), CAST(query_vec_b AS DOUBLE[]))) * sqrt(list_dot_product(CAST(c.vec_b AS DOUBLE[]), CAST(c.vec_b AS DOUBLE[])))) END FROM e
), rk AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model, query_id ORDER BY score DESC NULLS LAST, passage_id ASC, pos ASC) AS INTEGER) AS rank FROM sc
),
qm AS (
  SELECT model, query_id, CAST(count(*) FILTER (WHERE coalesce(is_gold, false)) AS INTEGER) AS gold,
         count(*) FILTER (WHERE NOT coalesce(is_gold, false)) AS others,
         CASE WHEN count(*) FILTER (WHERE coalesce(is_gold, false)) > 0
              THEN count(*) FILTER (WHERE coalesce(is_gold, false) AND rank <= 5) * 1.0 / count(*) FILTER (WHERE coalesce(is_gold, false)) END AS recall_at_5,
         avg(score) FILTER (WHERE coalesce(is_gold, false)) - avg(score) FILTER (WHERE NOT coalesce(is_gold, false)) AS separation
  FROM rk GROUP BY 1, 2
),
mm AS (
  SELECT model, count(*) AS queries, avg(recall_at_5) AS mean_recall, avg(separation) AS mean_separation
  FROM qm WHERE gold > 0 AND others > 0 AND recall_at_5 IS NOT NULL AND separation IS NOT NULL GROUP BY 1
),
o AS (
  SELECT max(mean_recall) FILTER (WHERE model = 'a') AS recall_a, max(mean_recall) FILTER (WHERE model = 'b') AS recall_b,
         max(mean_separation) FILTER (WHERE model = 'a') AS separation_a, max(mean_separation) FILTER (WHERE model = 'b') AS separation_b,
         coalesce(max(queries) FILTER (WHERE model = 'a'), 0) AS queries_a, coalesce(max(queries) FILTER (WHERE model = 'b'), 0) AS queries_b
  FROM mm
)
SELECT recall_a, recall_b, separation_a, separation_b, queries_a, queries_b,
       recall_b - recall_a AS recall_delta, separation_b - separation_a AS separation_delta,
       CASE WHEN coalesce(recall_b - recall_a > 0 AND separation_b - separation_a > 0, false) OR coalesce(recall_b - recall_a > 0.05, false) THEN 'switch' ELSE 'keep' END AS recommend
FROM o
