-- Canonical status and journey stage of each waybill's last status.
WITH s AS (
  SELECT stt_id, last_status,
         CASE WHEN last_status = 'CARGO TRUCK' THEN 'TRUCK' WHEN last_status IN ('CARGO TRAIN', 'CARGO PLANE') THEN 'E-CARGO' ELSE last_status END AS status_system
  FROM waybill
)
SELECT stt_id, last_status, status_system,
  CASE WHEN status_system IN ('BKD', 'PUP', 'STT ADJUSTED', 'BAGGING', 'CONS', 'STI-SC', 'STI', 'STT REMOVE') THEN 'First Mile'
       WHEN status_system IN ('E-CARGO', 'TRUCK', 'SHORTLAND', 'TRANSIT', 'MIS-ROUTE') THEN 'Linehaul'
       WHEN status_system IN ('STI-DEST', 'STI DEST-SC', 'HND', 'DEL', 'DEX', 'HAL', 'ODA', 'REJECTED') THEN 'Last Mile'
       ELSE 'Finished' END AS stage
FROM s
