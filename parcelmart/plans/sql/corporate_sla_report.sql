-- Verdicts per booking month and corporate client at as_of 2021-11-15 20:00, each waybill by its greatest promise.
WITH w AS (
  SELECT *, CASE WHEN client_code IN (SELECT code_customer FROM corporate_sla WHERE sla_edit = 'Onepack' AND nama_customer IS NOT NULL AND code_customer IS NOT NULL)
                 THEN 'ONEPACK' ELSE product END AS own
  FROM waybill WHERE source = 'CORPORATE' AND client_code IS NOT NULL AND created_name NOT ILIKE '%testing%'
), p AS (
  SELECT w.stt_id, any_value(w.client_code) AS client_code, any_value(w.own) AS own, any_value(w.stt_booked_at) AS booked, any_value(w.stt_pod_date) AS pod,
         any_value(w.last_status) AS st,
         max(coalesce(o.sla_origin, 0) + coalesce(d.sla_destination, 0)
             + CASE WHEN regexp_full_match(substring(l.estimate_sla, 3, 1), '[0-9]') THEN CAST(substring(l.estimate_sla, 3, 1) AS INTEGER) ELSE 0 END) AS m
  FROM w
  LEFT JOIN district o ON o.district_name = w.origin_district
  LEFT JOIN district d ON d.district_name = w.destination_district
  LEFT JOIN lane_estimate l ON l.estimate_sla_type = 'pos' AND l.estimate_sla_origin = w.origin AND l.estimate_sla_destination = w.destination
       AND l.estimate_sla_product = CASE WHEN w.own = 'LANDPACK' THEN 'JAGOPACK' ELSE w.own END
  GROUP BY w.stt_id
), v AS (
  SELECT *, CASE WHEN st IN ('CNX', 'STT REMOVE', 'SCRAP', 'CANX') THEN 'Closed' WHEN st IN ('POX', 'SPOD') THEN 'Forced'
    WHEN st IN ('POD', 'CODREJ') AND pod IS NOT NULL THEN CASE WHEN date_diff('day', CAST(booked AS DATE), CAST(pod AS DATE)) <= m THEN 'meet' ELSE 'late' END
    WHEN st NOT IN ('POD', 'CODREJ') AND pod IS NULL THEN CASE WHEN date_diff('day', CAST(booked AS DATE), DATE '2021-11-15') >= m THEN 'open_late' ELSE 'open_meet' END
    ELSE 'Undefined' END AS v FROM p
)
SELECT strftime(booked, '%Y-%m') AS month, client_code, count(*) AS shipments, count(*) FILTER (WHERE own = 'ONEPACK') AS onepack,
       count(*) FILTER (WHERE v = 'meet') AS meet, count(*) FILTER (WHERE v = 'late') AS late,
       count(*) FILTER (WHERE v = 'open_meet') AS open_meet, count(*) FILTER (WHERE v = 'open_late') AS open_late,
       count(*) FILTER (WHERE v = 'meet') / nullif(count(*) FILTER (WHERE v IN ('meet', 'late')), 0) AS meet_rate
FROM v GROUP BY 1, 2
