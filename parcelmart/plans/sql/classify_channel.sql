-- Sales channel from waybill-number and shipment-id prefixes; first matching rule wins.
SELECT stt_id, stt_no,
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
FROM waybill
