-- Mean signed amount per waybill and pivot type over the latest entries (0 when none).
WITH latest AS (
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
)
SELECT pg_trx_stt_no,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'booking' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'booking' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS booking,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'booking_adjustment' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'booking_adjustment' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS booking_adjustment,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'booking_adjustment_penalty' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'booking_adjustment_penalty' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS booking_adjustment_penalty,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'booking_cancel' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'booking_cancel' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS booking_cancel,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'booking_cancel_penalty' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'booking_cancel_penalty' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS booking_cancel_penalty,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'booking_comission' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'booking_comission' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS booking_comission,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'booking_comission_adjustment' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'booking_comission_adjustment' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS booking_comission_adjustment,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'booking_comission_cancel' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'booking_comission_cancel' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS booking_comission_cancel,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'booking_comission_revert' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'booking_comission_revert' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS booking_comission_revert,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'booking_revert' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'booking_revert' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS booking_revert,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'cod_earning' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'cod_earning' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS cod_earning,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'cod_fee' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'cod_fee' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS cod_fee,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'discount_booking_shipment_favourite' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'discount_booking_shipment_favourite' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS discount_booking_shipment_favourite,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'insurance_booking_cancel' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'insurance_booking_cancel' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS insurance_booking_cancel,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'insurance_comission' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'insurance_comission' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS insurance_comission,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'insurance_comission_adjustment' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'insurance_comission_adjustment' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS insurance_comission_adjustment,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'insurance_comission_cancel' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'insurance_comission_cancel' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS insurance_comission_cancel,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'insurance_comission_revert' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'insurance_comission_revert' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS insurance_comission_revert,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'stt_add_adjustment_saldo' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'stt_add_adjustment_saldo' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS stt_add_adjustment_saldo,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'stt_deduct_adjustment_saldo' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'stt_deduct_adjustment_saldo' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS stt_deduct_adjustment_saldo,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'top_up_manual' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'top_up_manual' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS top_up_manual,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'top_up_shipment_favourite' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'top_up_shipment_favourite' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS top_up_shipment_favourite,
  coalesce(CAST(sum(CASE WHEN pg_trx_type = 'withdraw' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END) AS DOUBLE) / count(CASE WHEN pg_trx_type = 'withdraw' THEN CASE WHEN pg_trx_activity = 'debit' THEN pg_trx_amount ELSE -pg_trx_amount END END), 0.0) AS withdraw
FROM latest GROUP BY pg_trx_stt_no
