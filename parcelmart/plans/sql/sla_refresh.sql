-- Waybills whose status, days or verdict at as_of 2021-11-15 20:00 change after re-checked tracking replies.
WITH b AS (
  SELECT upper(trim(stt_no)) AS no, CASE WHEN json_valid(body) THEN body END AS body FROM tracking_recheck
), h AS (
  SELECT no, unnest(CAST(json_extract(body, '$.stts[0].history') AS JSON[])) AS e FROM b
), x AS (
  SELECT no, e ->> '$.status' AS st, CASE WHEN regexp_full_match(e ->> '$.created_at', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN TRY_CAST(e ->> '$.created_at' AS TIMESTAMP) END AS tm FROM h
), m AS (
  SELECT no, unnest(max(struct_pack(tm := tm, st := st))) FROM x WHERE tm IS NOT NULL AND st IS NOT NULL GROUP BY no
), w AS (
  SELECT w.*, CASE WHEN source = 'CORPORATE' AND client_code IN (SELECT code_customer FROM corporate_sla WHERE sla_edit = 'Onepack' AND nama_customer IS NOT NULL)
                   THEN 'ONEPACK' ELSE product END AS own FROM waybill w
), p AS (
  SELECT w.stt_id, max(coalesce(o.sla_origin, 0) + coalesce(d.sla_destination, 0)
             + CASE WHEN regexp_full_match(substring(l.estimate_sla, 3, 1), '[0-9]') THEN CAST(substring(l.estimate_sla, 3, 1) AS INTEGER) ELSE 0 END) AS m
  FROM w
  LEFT JOIN district o ON o.district_name = w.origin_district
  LEFT JOIN district d ON d.district_name = w.destination_district
  LEFT JOIN lane_estimate l ON l.estimate_sla_type = 'pos' AND l.estimate_sla_origin = w.origin AND l.estimate_sla_destination = w.destination
       AND l.estimate_sla_product = CASE WHEN w.own = 'LANDPACK' THEN 'JAGOPACK' ELSE w.own END
  GROUP BY w.stt_id
), r AS (
  SELECT stt_id, stt_no, 0 AS after, last_status AS st, stt_pod_date AS pod, stt_booked_at AS booked FROM waybill
  UNION ALL
  SELECT stt_id, stt_no, 1, CASE WHEN tm > stt_updated_at THEN m.st ELSE last_status END,
         coalesce(stt_pod_date, CASE WHEN tm > stt_updated_at AND m.st = 'POD' THEN tm END), stt_booked_at
  FROM waybill LEFT JOIN m ON m.no = stt_no
), v AS (
  SELECT r.*, CASE WHEN pod IS NOT NULL THEN date_diff('day', CAST(booked AS DATE), CAST(pod AS DATE)) WHEN st IN ('POD', 'CODREJ') THEN 0 END AS act,
         CASE WHEN pod IS NOT NULL THEN date_diff('day', CAST(booked AS DATE), CAST(pod AS DATE)) ELSE date_diff('day', DATE '2021-11-15', CAST(booked AS DATE) + CAST(p.m AS INTEGER)) END AS diff,
         CASE WHEN st IN ('CNX', 'STT REMOVE', 'SCRAP', 'CANX') THEN 'Closed' WHEN st IN ('POX', 'SPOD') THEN 'Forced Closed'
           WHEN st IN ('POD', 'CODREJ') AND pod IS NOT NULL THEN CASE WHEN date_diff('day', CAST(booked AS DATE), CAST(pod AS DATE)) <= p.m THEN 'Meet SLA' ELSE 'Late SLA' END
           WHEN st NOT IN ('POD', 'CODREJ') AND pod IS NULL THEN CASE WHEN date_diff('day', CAST(booked AS DATE), DATE '2021-11-15') >= p.m THEN 'ON PROCESS Late SLA' ELSE 'ON PROCESS Meet SLA' END
           ELSE 'Undefined' END AS verdict
  FROM r JOIN p USING (stt_id)
)
SELECT n.stt_id, n.stt_no, o.verdict AS old_on_process, n.st AS last_status, CAST(n.act AS INTEGER) AS act_sla, CAST(n.diff AS INTEGER) AS diff_sla, n.verdict AS on_process
FROM v n JOIN v o ON o.stt_id = n.stt_id AND o.after = 0
WHERE n.after = 1 AND (n.st, n.act, n.diff, n.verdict) IS DISTINCT FROM (o.st, o.act, o.diff, o.verdict)
