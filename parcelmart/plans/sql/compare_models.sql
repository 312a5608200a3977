-- Per-query votes of the challenger against the base model.
WITH e AS (
  SELECT query_id, query_vec_a, query_vec_b, unnest(contexts) AS c, unnest(range(0, CAST(len(contexts) AS BIGINT))) AS pos FROM qa_sample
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
tr AS (
  SELECT rk.model, rk.query_id,
         arg_min(rk.rank, rk.rank) FILTER (WHERE contains(lower(rk.title), n.needle) AND length(rk.title) < 20) AS target_rank,
         arg_min(rk.score, rk.rank) FILTER (WHERE contains(lower(rk.title), n.needle) AND length(rk.title) < 20) AS target_score
  FROM rk JOIN (SELECT query_id, lower(sub_questions[1].entities[1]) AS needle FROM qa_sample) n
       ON rk.query_id = n.query_id AND n.needle IS NOT NULL
  GROUP BY 1, 2
),
v AS (
  SELECT qa.query_id, qa.recall_at_5 AS ra, qb.recall_at_5 AS rb, qa.separation AS sa, qb.separation AS sb, ta.target_rank AS ta, tb.target_rank AS tb
  FROM (SELECT * FROM qm WHERE model = 'a') qa
  FULL JOIN (SELECT * FROM qm WHERE model = 'b') qb ON qa.query_id = qb.query_id
  LEFT JOIN (SELECT * FROM tr WHERE model = 'a') ta ON ta.query_id = coalesce(qa.query_id, qb.query_id)
  LEFT JOIN (SELECT * FROM tr WHERE model = 'b') tb ON tb.query_id = coalesce(qa.query_id, qb.query_id)
)
SELECT query_id, CAST(ta - tb AS INTEGER) AS rank_change,
       CAST(coalesce(tb < ta, false)::INT + coalesce(sb > sa, false)::INT + coalesce(rb > ra, false)::INT AS INTEGER) AS votes,
       coalesce(tb < ta, false)::INT + coalesce(sb > sa, false)::INT + coalesce(rb > ra, false)::INT >= 2 AS challenger_wins
FROM v
