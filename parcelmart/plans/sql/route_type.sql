-- Route class per waybill and island pair.
WITH isl AS (SELECT DISTINCT city_code, island FROM district WHERE island IS NOT NULL)
SELECT w.stt_id, w.stt_no, o.island AS origin_island, d.island AS destination_island,
       CASE WHEN w.origin = w.destination THEN 'INTRA-CITY'
            WHEN o.island IS NOT NULL AND d.island IS NOT NULL AND o.island = d.island THEN 'INTRA-ISLAND'
            WHEN o.island IS NOT NULL AND d.island IS NOT NULL THEN 'INTER-ISLAND'
            WHEN w.product = 'INTERPACK' THEN 'INTERNATIONAL'
            ELSE 'Undefined' END AS route_type
FROM waybill w
LEFT JOIN isl o ON o.city_code = w.origin
LEFT JOIN isl d ON d.city_code = w.destination
