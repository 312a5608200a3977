-- Most recently updated row per waybill number (ties: greatest stt_id).
SELECT * FROM waybill
QUALIFY row_number() OVER (PARTITION BY stt_no ORDER BY stt_updated_at DESC, stt_id DESC) = 1
