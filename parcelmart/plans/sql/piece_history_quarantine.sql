-- Staging rows with a value that does not cast, and the first failing column.
SELECT * FROM (SELECT *, CASE WHEN (coalesce(trim(stt_piece_id), '') <> '' AND (CASE WHEN regexp_full_match(stt_piece_id, '[+-]?[0-9]+') THEN TRY_CAST(stt_piece_id AS BIGINT) END) IS NULL) THEN 'stt_piece_id' WHEN (coalesce(trim(stt_id), '') <> '' AND (CASE WHEN regexp_full_match(stt_id, '[+-]?[0-9]+') THEN TRY_CAST(stt_id AS BIGINT) END) IS NULL) THEN 'stt_id' WHEN (coalesce(trim(stt_piece_no), '') <> '' AND (CASE WHEN regexp_full_match(stt_piece_no, '[+-]?[0-9]+') THEN TRY_CAST(stt_piece_no AS BIGINT) END) IS NULL) THEN 'stt_piece_no' WHEN (coalesce(trim(history_id), '') <> '' AND (CASE WHEN regexp_full_match(history_id, '[+-]?[0-9]+') THEN TRY_CAST(history_id AS BIGINT) END) IS NULL) THEN 'history_id' WHEN (coalesce(trim(history_actor_id), '') <> '' AND (CASE WHEN regexp_full_match(history_actor_id, '[+-]?[0-9]+') THEN TRY_CAST(history_actor_id AS BIGINT) END) IS NULL) THEN 'history_actor_id' WHEN (coalesce(trim(history_created_by), '') <> '' AND (CASE WHEN regexp_full_match(history_created_by, '[+-]?[0-9]+') THEN TRY_CAST(history_created_by AS BIGINT) END) IS NULL) THEN 'history_created_by' WHEN (coalesce(trim(history_reff_id), '') <> '' AND (CASE WHEN regexp_full_match(history_reff_id, '[+-]?[0-9]+') THEN TRY_CAST(history_reff_id AS BIGINT) END) IS NULL) THEN 'history_reff_id' WHEN (coalesce(trim(stt_piece_length), '') <> '' AND (CASE WHEN regexp_full_match(stt_piece_length, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_length AS DOUBLE) END) IS NULL) THEN 'stt_piece_length' WHEN (coalesce(trim(stt_piece_width), '') <> '' AND (CASE WHEN regexp_full_match(stt_piece_width, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_width AS DOUBLE) END) IS NULL) THEN 'stt_piece_width' WHEN (coalesce(trim(stt_piece_height), '') <> '' AND (CASE WHEN regexp_full_match(stt_piece_height, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_height AS DOUBLE) END) IS NULL) THEN 'stt_piece_height' WHEN (coalesce(trim(stt_piece_gross_weight), '') <> '' AND (CASE WHEN regexp_full_match(stt_piece_gross_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_gross_weight AS DOUBLE) END) IS NULL) THEN 'stt_piece_gross_weight' WHEN (coalesce(trim(stt_piece_volume_weight), '') <> '' AND (CASE WHEN regexp_full_match(stt_piece_volume_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_volume_weight AS DOUBLE) END) IS NULL) THEN 'stt_piece_volume_weight' WHEN (coalesce(trim(history_created_at), '') <> '' AND (CASE WHEN regexp_full_match(history_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(history_created_at AS TIMESTAMP) END) IS NULL) THEN 'history_created_at' WHEN (coalesce(trim(history_action_created_at), '') <> '' AND (CASE WHEN regexp_full_match(history_action_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(history_action_created_at AS TIMESTAMP) END) IS NULL) THEN 'history_action_created_at' WHEN (coalesce(trim(process_created), '') <> '' AND (CASE WHEN regexp_full_match(process_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(process_created AS TIMESTAMP) END) IS NULL) THEN 'process_created' WHEN (coalesce(trim(process_finished), '') <> '' AND (CASE WHEN regexp_full_match(process_finished, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(process_finished AS TIMESTAMP) END) IS NULL) THEN 'process_finished' END AS failed_column FROM piece_history_raw) WHERE failed_column IS NOT NULL
