-- Waybills whose booking charges in the ledger do not add up to the amount due.
WITH w AS (
  SELECT * FROM waybill QUALIFY row_number() OVER (PARTITION BY stt_no ORDER BY stt_updated_at DESC NULLS LAST, stt_id DESC NULLS LAST) = 1
), e AS (
  SELECT DISTINCT * FROM ledger_entry WHERE pg_trx_type IN ('booking', 'booking_adjustment', 'booking_cancel', 'booking_revert')
), r AS (
  SELECT w.stt_no, w.pos_code, w.last_status,
         (SELECT count(*) FROM e WHERE e.pg_trx_stt_no = w.stt_no AND pg_trx_type = 'booking') AS bookings,
         (SELECT coalesce(sum(CASE pg_trx_activity WHEN 'debit' THEN pg_trx_amount WHEN 'credit' THEN -pg_trx_amount END), 0)
          FROM e WHERE e.pg_trx_stt_no = w.stt_no) AS charged,
         CASE WHEN last_status IN ('CANX', 'CNX', 'STT REMOVE') THEN 0 ELSE stt_total_amount END AS due
  FROM w
)
SELECT *, charged - due AS difference FROM r WHERE charged IS DISTINCT FROM due
