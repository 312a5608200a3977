-- Shipments meeting their SLA by booking month and route type (test bookings removed).
WITH lanes AS (
  SELECT estimate_sla_origin AS lo, estimate_sla_destination AS ld, estimate_sla_product AS lp,
         CASE WHEN regexp_full_match(substring(estimate_sla, 3, 1), '[0-9]') THEN CAST(substring(estimate_sla, 3, 1) AS INTEGER) ELSE 0 END AS days
  FROM lane_estimate WHERE estimate_sla_type = 'pos'
), w AS (
  SELECT * FROM waybill WHERE NOT (lower(created_name) LIKE '%testing%')
), p AS (
  SELECT w.*, coalesce(o.sla_origin, 0) + coalesce(d.sla_destination, 0) + coalesce(l.days, 0) AS sla_max
  FROM w
  LEFT JOIN district o ON o.district_name = w.origin_district
  LEFT JOIN district d ON d.district_name = w.destination_district
  LEFT JOIN lanes l ON l.lo = w.origin AND l.ld = w.destination
       AND l.lp = CASE WHEN w.product = 'LANDPACK' THEN 'JAGOPACK' ELSE w.product END
), v AS (
  SELECT stt_id, stt_booked_at,
       CASE WHEN last_status IN ('CNX', 'STT REMOVE', 'SCRAP', 'CANX') THEN 'Closed'
            WHEN last_status IN ('POX', 'SPOD') THEN 'Forced Closed'
            WHEN last_status IN ('POD', 'CODREJ') AND stt_pod_date IS NOT NULL THEN
                 CASE WHEN date_diff('day', CAST(stt_booked_at AS DATE), CAST(stt_pod_date AS DATE)) <= sla_max THEN 'Meet SLA' ELSE 'Late SLA' END
            WHEN last_status IS NOT NULL AND last_status NOT IN ('POD', 'CODREJ') AND stt_pod_date IS NULL THEN
                 CASE WHEN date_diff('day', CAST(stt_booked_at AS DATE), DATE '2021-11-15') >= sla_max THEN 'ON PROCESS Late SLA' ELSE 'ON PROCESS Meet SLA' END
            ELSE 'Undefined' END AS on_process
  FROM p
), isl AS (SELECT DISTINCT city_code, island FROM district WHERE island IS NOT NULL),
r AS (
  SELECT w.stt_id,
       CASE WHEN w.origin = w.destination THEN 'INTRA-CITY'
            WHEN o.island IS NOT NULL AND d.island IS NOT NULL AND o.island = d.island THEN 'INTRA-ISLAND'
            WHEN o.island IS NOT NULL AND d.island IS NOT NULL THEN 'INTER-ISLAND'
            WHEN w.product = 'INTERPACK' THEN 'INTERNATIONAL'
            ELSE 'Undefined' END AS route_type
  FROM w LEFT JOIN isl o ON o.city_code = w.origin LEFT JOIN isl d ON d.city_code = w.destination
)
SELECT strftime(v.stt_booked_at, '%Y-%m') AS month, r.route_type,
       count(*) AS shipments,
       count(*) FILTER (WHERE on_process = 'Meet SLA') AS meet,
       count(*) FILTER (WHERE on_process = 'Late SLA') AS late,
       count(*) FILTER (WHERE on_process = 'ON PROCESS Late SLA') AS open_late,
       CASE WHEN count(*) FILTER (WHERE on_process IN ('Meet SLA', 'Late SLA')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE on_process = 'Meet SLA') * 1.0 / count(*) FILTER (WHERE on_process IN ('Meet SLA', 'Late SLA')) END AS meet_rate
FROM v JOIN r ON v.stt_id = r.stt_id
GROUP BY 1, 2
