-- Next-scan and delivery deadlines at as_of 2021-11-15 20:00 (now = 2021-11-16 03:00 local).
WITH lanes AS (
  SELECT estimate_sla_origin AS lo, estimate_sla_destination AS ld, estimate_sla_product AS lp,
         CASE WHEN regexp_full_match(substring(estimate_sla, 3, 1), '[0-9]') THEN CAST(substring(estimate_sla, 3, 1) AS INTEGER) ELSE 0 END AS days
  FROM lane_estimate
), p AS (
  SELECT DISTINCT w.stt_id, w.stt_no, w.product, w.stt_booked_at, w.stt_updated_at,
         coalesce(o.sla_origin, 0) + coalesce(d.sla_destination, 0) + coalesce(l.days, 0) AS sla_max
  FROM waybill w
  LEFT JOIN district o ON o.district_name = w.origin_district
  LEFT JOIN district d ON d.district_name = w.destination_district
  LEFT JOIN lanes l ON l.lo = w.origin AND l.ld = w.destination
       AND l.lp = CASE WHEN w.product = 'LANDPACK' THEN 'JAGOPACK' ELSE w.product END
), q AS (
  SELECT stt_id, stt_no, product,
         CAST(CASE WHEN product = 'ONEPACK' THEN 8 WHEN product IS NOT NULL THEN 24 END AS INTEGER) AS status_params,
         CAST(CASE WHEN product = 'ONEPACK' THEN 1 ELSE sla_max END AS INTEGER) AS stt_sla_max,
         CASE WHEN product = 'ONEPACK' THEN stt_updated_at + INTERVAL 8 HOUR ELSE stt_updated_at + INTERVAL 24 HOUR END AS eta_status,
         stt_booked_at
  FROM p
)
SELECT stt_id, stt_no, product, status_params, stt_sla_max, eta_status,
       stt_booked_at + to_days(stt_sla_max) AS eta_sla,
       date_diff('hour', TIMESTAMP '2021-11-16 03:00:00', date_trunc('hour', eta_status)) AS diff_status,
       CAST(date_diff('day', DATE '2021-11-16', CAST(stt_booked_at + to_days(stt_sla_max) AS DATE)) AS INTEGER) AS diff_sla
FROM q
