-- One row per history entry of the first waybill of each tracking reply.
WITH r AS (
  SELECT stt_no AS requested_key, fetched_at, json_extract(body, '$.stts[0]') AS s
  FROM tracking_reply
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.stts') = 'ARRAY' AND json_array_length(body, '$.stts') > 0
), h AS (
  SELECT *, unnest(range(CAST(coalesce(json_array_length(s, '$.history'), 0) AS BIGINT))) AS i FROM r
)
SELECT requested_key, fetched_at, CAST(i + 1 AS INTEGER) AS pos,
       s->>'$.stt_no' AS stt_no, s->>'$.stt_status' AS stt_status, s->>'$.origin' AS origin, s->>'$.destination' AS destination,
       s->>'$.product' AS product, s->>'$.booked_at' AS booked_at, TRY_CAST(s->>'$.chargeable_weight' AS DOUBLE) AS chargeable_weight,
       json_extract_string(s, '$.history[' || i || '].status') AS status,
       json_extract_string(s, '$.history[' || i || '].location') AS location,
       json_extract_string(s, '$.history[' || i || '].created_at') AS created_at,
       json_extract_string(s, '$.history[' || i || '].remarks') AS remarks
FROM h
