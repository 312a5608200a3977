-- Pieces per hub at the end of each day, found anew for every day from all earlier scans.
WITH s AS (
  SELECT DISTINCT stt_piece_id AS p, history_location AS loc, history_status AS st,
         CASE WHEN regexp_full_match(history_created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(history_created_at AS TIMESTAMP) END AS tm
  FROM piece_history_raw WHERE trim(history_location) <> ''
), d AS (
  SELECT unnest(generate_series(DATE '2021-09-01', DATE '2021-11-15', INTERVAL 1 DAY))::DATE AS day
), l AS (
  SELECT day, p, max(row(tm, loc, coalesce(st, ''))) AS x
  FROM d JOIN s ON s.tm + INTERVAL 7 HOUR < d.day + INTERVAL 1 DAY GROUP BY day, p
), y AS (
  SELECT day, x[2] AS loc, x[3] AS st, date_diff('day', (x[1] + INTERVAL 7 HOUR)::DATE, day) AS age FROM l
)
SELECT loc AS history_location, day, count(*) AS pieces, count(*) FILTER (age > 0) AS idle, max(age) AS oldest_days
FROM y WHERE st NOT IN ('POD', 'CNX', 'POX', 'CANX', 'SCRAP', 'RTS', 'CODREJ') GROUP BY 1, 2
