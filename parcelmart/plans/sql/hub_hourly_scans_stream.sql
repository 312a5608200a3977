-- Scans per hub and hour of scan time, every repeated row counted.
WITH r AS (SELECT history_location, date_trunc('hour', CASE WHEN regexp_full_match(history_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(history_created_at AS TIMESTAMP) END) AS hour FROM piece_history_raw)
SELECT history_location, hour, count(*) AS scans FROM r WHERE hour IS NOT NULL GROUP BY 1, 2
