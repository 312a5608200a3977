-- Entries at the latest time of every (waybill, type) over the whole ledger; ties and repeats stay.
WITH h AS (
  SELECT pg_trx_stt_no, pg_trx_type, pg_trx_amount, pg_trx_activity, pg_trx_created_at
  FROM ledger_entry
  WHERE pg_trx_stt_no IS NOT NULL AND pg_trx_type IS NOT NULL AND pg_trx_created_at IS NOT NULL
), m AS (
  SELECT pg_trx_stt_no, pg_trx_type, max(pg_trx_created_at) AS mx FROM h GROUP BY 1, 2
)
SELECT h.* FROM h JOIN m ON h.pg_trx_stt_no = m.pg_trx_stt_no AND h.pg_trx_type = m.pg_trx_type AND h.pg_trx_created_at = m.mx
