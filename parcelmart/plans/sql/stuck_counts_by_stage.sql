-- Open and stuck waybill rows per channel and stage, bookings from 2021-10-17, at as_of 2021-11-15 20:00.
WITH dl AS (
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
  
), st AS (
  SELECT stt_id, last_status, stt_no AS w_no, stt_shipment_id, stt_booked_by_type, stt_booked_at AS w_booked,
    CASE WHEN s IN ('BKD', 'PUP', 'STT ADJUSTED', 'BAGGING', 'CONS', 'STI-SC', 'STI', 'STT REMOVE') THEN 'First Mile'
         WHEN s IN ('E-CARGO', 'TRUCK', 'SHORTLAND', 'TRANSIT', 'MIS-ROUTE') THEN 'Linehaul'
         WHEN s IN ('STI-DEST', 'STI DEST-SC', 'HND', 'DEL', 'DEX', 'HAL', 'ODA', 'REJECTED') THEN 'Last Mile'
         ELSE 'Finished' END AS stage
  FROM (SELECT *, CASE WHEN last_status = 'CARGO TRUCK' THEN 'TRUCK' WHEN last_status IN ('CARGO TRAIN', 'CARGO PLANE') THEN 'E-CARGO' ELSE last_status END AS s FROM waybill)
), f AS (
  SELECT dl.*, st.stage, st.last_status, st.stt_shipment_id, st.stt_booked_by_type, st.w_booked,
    CASE WHEN dl.product IS NULL THEN FALSE
         WHEN dl.product = 'ONEPACK' THEN coalesce(diff_status <= 0, FALSE)
         ELSE coalesce(diff_status <= -1, FALSE) END AS s_bad,
    CASE WHEN dl.product IS NULL THEN FALSE
         WHEN dl.product = 'ONEPACK' THEN coalesce(diff_sla <= 0, FALSE)
         WHEN st.stage IN ('First Mile', 'Linehaul') THEN coalesce(diff_sla <= 1, FALSE)
         WHEN st.stage = 'Last Mile' THEN coalesce(diff_sla <= 0, FALSE)
         ELSE FALSE END AS l_bad
  FROM dl JOIN st ON dl.stt_id = st.stt_id
), g AS (
  SELECT *, CASE WHEN product IS NULL THEN FALSE
                 WHEN product = 'ONEPACK' THEN s_bad
                 WHEN stage IN ('First Mile', 'Linehaul') THEN l_bad
                 WHEN stage = 'Last Mile' THEN s_bad AND l_bad
                 ELSE FALSE END AS f_bad
  FROM f
)
, c AS (
  SELECT *,
    CASE
      WHEN left(stt_no, 2) IN ('09', '10', '11') THEN 'POS'
      WHEN left(stt_no, 2) IN ('76', '77', '78', '95', '96', '97', '98', '99')
           OR (left(stt_no, 2) = '19' AND stt_booked_by_type = 'internal') THEN 'CORPORATE'
      WHEN (left(stt_no, 2) = '88' AND starts_with(stt_shipment_id, 'B1'))
           OR regexp_matches(stt_shipment_id, '^ {0,5}B2') OR regexp_matches(stt_shipment_id, '^ {1,3}B') THEN 'BUKALAPAK'
      WHEN (left(stt_no, 2) = '88' AND starts_with(stt_shipment_id, 'TK'))
           OR regexp_matches(stt_shipment_id, '^ {1,3}T') OR contains(stt_shipment_id, 'T1') THEN 'TOKOPEDIA'
      WHEN left(stt_no, 2) = '88' OR (left(stt_no, 2) = '81' AND starts_with(stt_shipment_id, 'AG'))
           OR starts_with(stt_shipment_id, ' AG') OR regexp_matches(stt_shipment_id, '^ ?A[DSP]') THEN 'CUST APP'
      WHEN left(stt_no, 2) = '88' AND starts_with(stt_shipment_id, 'AW') THEN 'WHATS APP'
      WHEN left(stt_no, 2) = '19' AND stt_booked_by_type = 'pos' THEN 'CBP'
      ELSE 'OTHER' END AS channel
  FROM g
  WHERE last_status IS NOT NULL AND last_status NOT IN ('POD', 'CNX', 'POX', 'CANX', 'SCRAP', 'RTS', 'CODREJ')
    AND CAST(w_booked + INTERVAL 7 HOUR AS DATE) BETWEEN DATE '2021-10-17' AND DATE '2021-11-15'
)
SELECT channel, stage, count(*) AS open_rows, count(*) FILTER (WHERE f_bad) AS stuck_rows
FROM c GROUP BY 1, 2
