-- Linehaul legs of every waybill number, in order of creation.
WITH l AS (SELECT DISTINCT w.stt_no, c.* FROM waybill w JOIN cargo_leg c ON c.stt_id = w.stt_id),
g AS (
  SELECT stt_no, count(*) AS legs,
         list(cargo_no ORDER BY cargo_created_at NULLS LAST, leg_id) AS n, list(cargo_created_at ORDER BY cargo_created_at NULLS LAST, leg_id) AS c,
         list(cargo_type ORDER BY cargo_created_at NULLS LAST, leg_id) AS t, list(cargo_arrived_at ORDER BY cargo_created_at NULLS LAST, leg_id) AS a,
         list(cargo_origin ORDER BY cargo_created_at NULLS LAST, leg_id) AS o,
         string_agg(cargo_type, '-' ORDER BY cargo_created_at NULLS LAST, leg_id) AS modes,
         string_agg(cargo_destination, '-' ORDER BY cargo_created_at NULLS LAST, leg_id) AS d
  FROM l GROUP BY stt_no
)
SELECT w.stt_no, coalesce(legs, 0) AS legs, n[1] AS first_cargo, c[1] AS first_cargo_created, t[1] AS first_cargo_type,
       n[-1] AS last_cargo, a[-1] AS last_cargo_arr, t[-1] AS last_cargo_type, modes, o[1] || '-' || d AS route
FROM (SELECT DISTINCT stt_no FROM waybill) w LEFT JOIN g ON g.stt_no = w.stt_no
