-- Point-of-sale report rows booked on local days 2021-11-15 and 2021-11-16 (as_of 2021-11-15 20:00).
WITH a AS (SELECT poscode, max(new_contact) AS c FROM agent_contact GROUP BY 1)
SELECT w.stt_no AS stt_number, w.source AS channel, w.last_status AS status, w.product, w.chargeable_weight,
       w.sender_name AS origin_name, CASE WHEN left(w.sender_phone, 1) = '8' THEN '08' || substring(w.sender_phone, 2)
            WHEN left(w.sender_phone, 2) = '62' THEN '08' || substring(w.sender_phone, 3)
            WHEN left(w.sender_phone, 3) = '+62' THEN '0' || substring(w.sender_phone, 4)
            ELSE w.sender_phone END AS origin_phone, w.origin, w.destination,
       w.recipient_name AS destination_name, CASE WHEN left(w.recipient_phone, 1) = '8' THEN '08' || substring(w.recipient_phone, 2)
            WHEN left(w.recipient_phone, 2) = '62' THEN '08' || substring(w.recipient_phone, 3)
            WHEN left(w.recipient_phone, 3) = '+62' THEN '0' || substring(w.recipient_phone, 4)
            ELSE w.recipient_phone END AS destination_phone,
       w.pos_code, a.c AS pos_phone, date_trunc('minute', w.stt_booked_at) AS stt_created_date,
       DATE '2021-11-14' AS da_batchdate, CASE WHEN w.last_status IN ('CANX', 'CNX', 'STT REMOVE') THEN '1' WHEN w.last_status IS NULL THEN '0' ELSE '2' END AS flag
FROM waybill w LEFT JOIN a ON a.poscode = w.pos_code
WHERE CAST(w.stt_booked_at + INTERVAL 7 HOUR AS DATE) BETWEEN DATE '2021-11-15' AND DATE '2021-11-16'
