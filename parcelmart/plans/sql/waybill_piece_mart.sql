-- Waybills left-joined to their distinct pieces; da_batchdate 2021-11-15.
WITH c AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(stt_id, '[+-]?[0-9]+') THEN TRY_CAST(stt_id AS BIGINT) END AS c_id, CASE WHEN regexp_full_match(stt_piece_id, '[+-]?[0-9]+') THEN TRY_CAST(stt_piece_id AS BIGINT) END AS stt_piece_id, CASE WHEN regexp_full_match(stt_piece_no, '[+-]?[0-9]+') THEN TRY_CAST(stt_piece_no AS BIGINT) END AS stt_piece_no
  FROM piece_history_raw
  WHERE (coalesce(trim(stt_id), '') = '' OR CASE WHEN regexp_full_match(stt_id, '[+-]?[0-9]+') THEN TRY_CAST(stt_id AS BIGINT) END IS NOT NULL) AND (coalesce(trim(stt_piece_id), '') = '' OR CASE WHEN regexp_full_match(stt_piece_id, '[+-]?[0-9]+') THEN TRY_CAST(stt_piece_id AS BIGINT) END IS NOT NULL) AND (coalesce(trim(stt_piece_no), '') = '' OR CASE WHEN regexp_full_match(stt_piece_no, '[+-]?[0-9]+') THEN TRY_CAST(stt_piece_no AS BIGINT) END IS NOT NULL)
)
SELECT w.stt_id, w.stt_no, w.product, w.last_status, w.stt_booked_at, c.stt_piece_id, c.stt_piece_no, DATE '2021-11-15' AS da_batchdate
FROM waybill w LEFT JOIN c ON c.c_id = w.stt_id
