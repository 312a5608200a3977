-- Agent phone per waybill: the greatest contact of the exactly matching agent code.
WITH a AS (SELECT poscode, max(new_contact) AS c FROM agent_contact GROUP BY 1)
SELECT w.stt_id, w.pos_code, a.c AS pos_phone FROM waybill w LEFT JOIN a ON a.poscode = w.pos_code
