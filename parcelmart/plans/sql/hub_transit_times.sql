-- Trips between neighbouring scans of a piece at different hubs.
WITH s AS (
  SELECT DISTINCT stt_piece_id AS p, history_location AS loc,
         CASE WHEN regexp_full_match(history_created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(history_created_at AS TIMESTAMP) END AS tm
  FROM piece_history_raw WHERE trim(history_location) <> ''
), t AS (
  SELECT p, lag(loc) OVER o AS from_hub, loc AS to_hub, epoch_us(tm) - lag(epoch_us(tm)) OVER o AS us
  FROM s WHERE tm IS NOT NULL WINDOW o AS (PARTITION BY p ORDER BY tm, loc)
)
SELECT from_hub, to_hub, count(*) AS trips, count(DISTINCT p) AS pieces, sum(us) / 3.6e9 / count(*) AS mean_hours, max(us) / 3.6e9 AS max_hours
FROM t WHERE from_hub <> to_hub GROUP BY 1, 2
