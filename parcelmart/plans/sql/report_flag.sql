-- Report state per waybill at as_of 2021-11-15 20:00; the batch date is the day before.
SELECT stt_id, last_status AS status, DATE '2021-11-14' AS da_batchdate,
       CASE WHEN last_status IN ('CANX', 'CNX', 'STT REMOVE') THEN '1' WHEN last_status IS NULL THEN '0' ELSE '2' END AS flag
FROM waybill
