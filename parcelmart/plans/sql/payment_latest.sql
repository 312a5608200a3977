-- Latest entries per (waybill, type) of waybills with entries since 2021-11-14 00:00; ties and repeats stay.
WITH touched AS (
  SELECT DISTINCT pg_trx_stt_no FROM ledger_entry
  WHERE pg_trx_created_at >= TIMESTAMP '2021-11-14 00:00:00' AND pg_trx_stt_no IS NOT NULL
), h AS (
  SELECT l.pg_trx_stt_no, l.pg_trx_type, l.pg_trx_amount, l.pg_trx_activity, l.pg_trx_created_at
  FROM ledger_entry l JOIN touched t ON l.pg_trx_stt_no = t.pg_trx_stt_no
  WHERE l.pg_trx_type IS NOT NULL AND l.pg_trx_created_at IS NOT NULL
), m AS (
  SELECT pg_trx_stt_no, pg_trx_type, max(pg_trx_created_at) AS mx FROM h GROUP BY 1, 2
)
SELECT h.* FROM h JOIN m ON h.pg_trx_stt_no = m.pg_trx_stt_no AND h.pg_trx_type = m.pg_trx_type AND h.pg_trx_created_at = m.mx
