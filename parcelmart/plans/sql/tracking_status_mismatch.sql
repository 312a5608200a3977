-- Waybills whose newest tracked status (per trimmed, upper-cased key) differs from their last status.
WITH r AS (
  SELECT upper(trim(stt_no)) AS k, fetched_at, json_extract_string(body, '$.stts[0].stt_status') AS tracking_status
  FROM tracking_reply
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.stts') = 'ARRAY' AND json_array_length(body, '$.stts') > 0
), l AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY k ORDER BY fetched_at DESC, tracking_status DESC NULLS LAST) = 1
)
SELECT w.stt_no, w.stt_id, l.tracking_status, w.last_status, l.fetched_at
FROM l JOIN waybill w ON w.stt_no = l.k
WHERE l.tracking_status IS DISTINCT FROM w.last_status
