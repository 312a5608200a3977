-- Promised days per waybill: origin district days + destination district days + lane days (pos lanes).
WITH lanes AS (
  SELECT estimate_sla_origin AS lo, estimate_sla_destination AS ld, estimate_sla_product AS lp,
         CASE WHEN regexp_full_match(substring(estimate_sla, 3, 1), '[0-9]') THEN CAST(substring(estimate_sla, 3, 1) AS INTEGER) ELSE 0 END AS days
  FROM lane_estimate WHERE estimate_sla_type = 'pos'
)
SELECT w.stt_id, w.stt_no,
       CAST(coalesce(o.sla_origin, 0) AS INTEGER) AS sla_origin,
       CAST(coalesce(d.sla_destination, 0) AS INTEGER) AS sla_destination,
       CAST(coalesce(l.days, 0) AS INTEGER) AS lane_days,
       CAST(coalesce(o.sla_origin, 0) + coalesce(d.sla_destination, 0) + coalesce(l.days, 0) AS INTEGER) AS sla_max
FROM waybill w
LEFT JOIN district o ON o.district_name = w.origin_district
LEFT JOIN district d ON d.district_name = w.destination_district
LEFT JOIN lanes l ON l.lo = w.origin AND l.ld = w.destination
     AND l.lp = CASE WHEN w.product = 'LANDPACK' THEN 'JAGOPACK' ELSE w.product END
