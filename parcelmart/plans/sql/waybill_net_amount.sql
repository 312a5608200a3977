-- Net signed amount (debit +, credit -, else 0; NULL amount 0), entries, first and last time per waybill.
SELECT pg_trx_stt_no,
       CAST(sum(CASE WHEN pg_trx_amount IS NULL THEN 0
                     WHEN pg_trx_activity = 'debit' THEN pg_trx_amount
                     WHEN pg_trx_activity = 'credit' THEN -pg_trx_amount ELSE 0 END) AS DECIMAL(28,2)) AS net_amount,
       count(*) AS entries, min(pg_trx_created_at) AS first_at, max(pg_trx_created_at) AS last_at
FROM ledger_entry WHERE pg_trx_stt_no IS NOT NULL GROUP BY 1
