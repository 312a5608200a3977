-- Waybill status, update time and delivery date after re-checked tracking replies.
WITH b AS (
  SELECT upper(trim(stt_no)) AS no, CASE WHEN json_valid(body) THEN body END AS body FROM tracking_recheck
), h AS (
  SELECT no, unnest(CAST(json_extract(body, '$.stts[0].history') AS JSON[])) AS e FROM b
), x AS (
  SELECT no, e ->> '$.status' AS st, CASE WHEN regexp_full_match(e ->> '$.created_at', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN TRY_CAST(e ->> '$.created_at' AS TIMESTAMP) END AS tm FROM h
), m AS (
  SELECT * FROM x WHERE tm IS NOT NULL AND st IS NOT NULL QUALIFY row_number() OVER (PARTITION BY no ORDER BY tm DESC, st DESC) = 1
)
SELECT stt_id, stt_no, CASE WHEN c THEN st ELSE last_status END AS last_status, CASE WHEN c THEN tm ELSE stt_updated_at END AS stt_updated_at,
       coalesce(stt_pod_date, CASE WHEN c AND st = 'POD' THEN tm END) AS stt_pod_date, c AS changed
FROM (SELECT w.*, m.st, m.tm, coalesce(m.tm > w.stt_updated_at, FALSE) AS c FROM waybill w LEFT JOIN m ON m.no = w.stt_no)
