-- Scans, distinct pieces and waybills per hub and local day (UTC + 7 h), repeats once.
WITH d AS (SELECT DISTINCT * FROM piece_history_raw),
r AS (SELECT history_location, CAST(CASE WHEN regexp_full_match(history_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(history_created_at AS TIMESTAMP) END + INTERVAL 7 HOUR AS DATE) AS day, stt_piece_id, stt_id FROM d)
SELECT history_location, day, count(*) AS scans, count(DISTINCT stt_piece_id) AS pieces, count(DISTINCT stt_id) AS waybills
FROM r WHERE day IS NOT NULL GROUP BY 1, 2
