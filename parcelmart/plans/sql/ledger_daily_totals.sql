-- Ledger totals per UTC day, type and activity.
SELECT CAST(pg_trx_created_at AS DATE) AS day, pg_trx_type, pg_trx_activity, count(*) AS entries,
       CAST(sum(pg_trx_amount) AS DECIMAL(28,2)) AS amount, count(*) FILTER (WHERE pg_trx_amount IS NULL) AS null_amounts
FROM ledger_entry GROUP BY 1, 2, 3
