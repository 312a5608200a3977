-- Monthly account statement per drop-off agent.
WITH cur AS (SELECT stt_no, pos_code FROM waybill QUALIFY row_number() OVER (PARTITION BY stt_no ORDER BY stt_updated_at DESC, stt_id DESC) = 1),
e AS (
  SELECT cur.pos_code, l.pg_trx_stt_no AS no, strftime(l.pg_trx_created_at, '%Y-%m') AS month,
         coalesce(CASE pg_trx_activity WHEN 'debit' THEN pg_trx_amount WHEN 'credit' THEN -pg_trx_amount ELSE 0 END, 0) AS amt,
         coalesce(regexp_matches(pg_trx_type, 'comm?ission'), FALSE) AS com
  FROM (SELECT DISTINCT * FROM ledger_entry) l JOIN cur ON cur.stt_no = l.pg_trx_stt_no
)
SELECT pos_code, month, count(DISTINCT no) AS waybills, count(*) AS entries, coalesce(sum(amt) FILTER (WHERE com), 0) AS commission,
       coalesce(sum(amt) FILTER (WHERE NOT com), 0) AS other, sum(amt) AS balance
FROM e GROUP BY 1, 2
