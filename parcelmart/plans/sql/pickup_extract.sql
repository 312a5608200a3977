-- Pickup scans of local days 2021-11-13 to 2021-11-16 with their waybill, repeats once.
WITH p AS (
  SELECT DISTINCT * FROM piece_history_raw
  WHERE history_status = 'PUP'
    AND CAST(CASE WHEN regexp_full_match(history_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(history_created_at AS TIMESTAMP) END + INTERVAL 7 HOUR AS DATE) BETWEEN DATE '2021-11-13' AND DATE '2021-11-16'
)
SELECT w.stt_id, w.stt_no, w.stt_shipment_id, w.product,
       CASE WHEN regexp_full_match(p.history_actor_id, '[+-]?[0-9]+') THEN TRY_CAST(p.history_actor_id AS BIGINT) END AS courier_id,
       CASE WHEN regexp_full_match(p.history_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(p.history_created_at AS TIMESTAMP) END AS pickup_at, p.history_id
FROM p JOIN waybill w ON w.stt_id = CASE WHEN regexp_full_match(p.stt_id, '[+-]?[0-9]+') THEN TRY_CAST(p.stt_id AS BIGINT) END
