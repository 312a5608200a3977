-- SLA verdict per promised-days row at as_of 2021-11-15 20:00 (now = its UTC date).
WITH lanes AS (
  SELECT estimate_sla_origin AS lo, estimate_sla_destination AS ld, estimate_sla_product AS lp,
         CASE WHEN regexp_full_match(substring(estimate_sla, 3, 1), '[0-9]') THEN CAST(substring(estimate_sla, 3, 1) AS INTEGER) ELSE 0 END AS days
  FROM lane_estimate WHERE estimate_sla_type = 'pos'
), p AS (
  SELECT w.*, coalesce(o.sla_origin, 0) + coalesce(d.sla_destination, 0) + coalesce(l.days, 0) AS sla_max
  FROM waybill w
  LEFT JOIN district o ON o.district_name = w.origin_district
  LEFT JOIN district d ON d.district_name = w.destination_district
  LEFT JOIN lanes l ON l.lo = w.origin AND l.ld = w.destination
       AND l.lp = CASE WHEN w.product = 'LANDPACK' THEN 'JAGOPACK' ELSE w.product END
)
SELECT stt_id, stt_no, CAST(sla_max AS INTEGER) AS sla_max,
       stt_booked_at + to_days(CAST(sla_max AS INTEGER)) AS eta_sla,
       CAST(CASE WHEN stt_pod_date IS NOT NULL THEN date_diff('day', CAST(stt_booked_at AS DATE), CAST(stt_pod_date AS DATE))
                 WHEN last_status IN ('POD', 'CODREJ') THEN 0 END AS INTEGER) AS act_sla,
       CAST(CASE WHEN stt_pod_date IS NOT NULL THEN date_diff('day', CAST(stt_booked_at AS DATE), CAST(stt_pod_date AS DATE))
                 ELSE date_diff('day', DATE '2021-11-15', CAST(stt_booked_at + to_days(CAST(sla_max AS INTEGER)) AS DATE)) END AS INTEGER) AS diff_sla,
       CASE WHEN last_status IN ('CNX', 'STT REMOVE', 'SCRAP', 'CANX') THEN 'Closed'
            WHEN last_status IN ('POX', 'SPOD') THEN 'Forced Closed'
            WHEN last_status IN ('POD', 'CODREJ') AND stt_pod_date IS NOT NULL THEN
                 CASE WHEN date_diff('day', CAST(stt_booked_at AS DATE), CAST(stt_pod_date AS DATE)) <= sla_max THEN 'Meet SLA' ELSE 'Late SLA' END
            WHEN last_status IS NOT NULL AND last_status NOT IN ('POD', 'CODREJ') AND stt_pod_date IS NULL THEN
                 CASE WHEN date_diff('day', CAST(stt_booked_at AS DATE), DATE '2021-11-15') >= sla_max THEN 'ON PROCESS Late SLA' ELSE 'ON PROCESS Meet SLA' END
            ELSE 'Undefined' END AS on_process
FROM p
