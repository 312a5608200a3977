-- First time of each status per waybill number, from all scans.
WITH s AS (
  SELECT CASE WHEN regexp_full_match(stt_id, '[+-]?[0-9]+') THEN TRY_CAST(stt_id AS BIGINT) END AS id,
         replace(replace(lower(history_status), ' ', '_'), '-', '_') AS k,
         CASE WHEN regexp_full_match(history_created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(history_created_at AS TIMESTAMP) END AS tm
  FROM piece_history_raw
)
SELECT w.stt_no,
       min(tm) FILTER (WHERE k = 'bkd') AS "bkd",
       min(tm) FILTER (WHERE k = 'pup') AS "pup",
       min(tm) FILTER (WHERE k = 'sti') AS "sti",
       min(tm) FILTER (WHERE k = 'sti_sc') AS "sti_sc",
       min(tm) FILTER (WHERE k = 'hnd') AS "hnd",
       min(tm) FILTER (WHERE k = 'cons') AS "cons",
       min(tm) FILTER (WHERE k = 'bagging') AS "bagging",
       min(tm) FILTER (WHERE k = 'bag') AS "bag",
       min(tm) FILTER (WHERE k = 'rts') AS "rts",
       min(tm) FILTER (WHERE k = 'cargo_train') AS "cargo_train",
       min(tm) FILTER (WHERE k = 'cargo_truck') AS "cargo_truck",
       min(tm) FILTER (WHERE k = 'cargo_plane') AS "cargo_plane",
       min(tm) FILTER (WHERE k = 'transit') AS "transit",
       min(tm) FILTER (WHERE k = 'mis_route') AS "mis_route",
       min(tm) FILTER (WHERE k = 'shortland') AS "shortland",
       min(tm) FILTER (WHERE k = 'sti_dest') AS "sti_dest",
       min(tm) FILTER (WHERE k = 'sti_dest_sc') AS "sti_dest_sc",
       min(tm) FILTER (WHERE k = 'del') AS "del",
       min(tm) FILTER (WHERE k = 'hal') AS "hal",
       min(tm) FILTER (WHERE k = 'oda') AS "oda",
       min(tm) FILTER (WHERE k = 'dex') AS "dex",
       min(tm) FILTER (WHERE k = 'sdex') AS "sdex",
       min(tm) FILTER (WHERE k = 'codrej') AS "codrej",
       min(tm) FILTER (WHERE k = 'pod') AS "pod",
       min(tm) FILTER (WHERE k = 'spod') AS "spod",
       min(tm) FILTER (WHERE k = 'rejected') AS "rejected",
       min(tm) FILTER (WHERE k = 'stt_adjusted') AS "stt_adjusted",
       min(tm) FILTER (WHERE k = 'stt_remove') AS "stt_remove",
       min(tm) FILTER (WHERE k = 'scrap') AS "scrap",
       min(tm) FILTER (WHERE k = 'cnx') AS "cnx"
FROM waybill w LEFT JOIN s ON s.id = w.stt_id GROUP BY w.stt_no
