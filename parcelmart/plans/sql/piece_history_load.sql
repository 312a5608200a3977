-- Typed rows of the piece-history staging table that fully cast; repeats stay.
SELECT
    CASE WHEN regexp_full_match(stt_piece_id, '[+-]?[0-9]+') THEN TRY_CAST(stt_piece_id AS BIGINT) END AS stt_piece_id,
    CASE WHEN regexp_full_match(stt_id, '[+-]?[0-9]+') THEN TRY_CAST(stt_id AS BIGINT) END AS stt_id,
    CASE WHEN regexp_full_match(stt_piece_no, '[+-]?[0-9]+') THEN TRY_CAST(stt_piece_no AS BIGINT) END AS stt_piece_no,
    CASE WHEN regexp_full_match(history_id, '[+-]?[0-9]+') THEN TRY_CAST(history_id AS BIGINT) END AS history_id,
    CASE WHEN regexp_full_match(history_actor_id, '[+-]?[0-9]+') THEN TRY_CAST(history_actor_id AS BIGINT) END AS history_actor_id,
    CASE WHEN regexp_full_match(history_created_by, '[+-]?[0-9]+') THEN TRY_CAST(history_created_by AS BIGINT) END AS history_created_by,
    CASE WHEN regexp_full_match(history_reff_id, '[+-]?[0-9]+') THEN TRY_CAST(history_reff_id AS BIGINT) END AS history_reff_id,
    CASE WHEN regexp_full_match(stt_piece_length, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_length AS DOUBLE) END AS stt_piece_length,
    CASE WHEN regexp_full_match(stt_piece_width, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_width AS DOUBLE) END AS stt_piece_width,
    CASE WHEN regexp_full_match(stt_piece_height, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_height AS DOUBLE) END AS stt_piece_height,
    CASE WHEN regexp_full_match(stt_piece_gross_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_gross_weight AS DOUBLE) END AS stt_piece_gross_weight,
    CASE WHEN regexp_full_match(stt_piece_volume_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_volume_weight AS DOUBLE) END AS stt_piece_volume_weight,
    stt_piece_last_status_id AS stt_piece_last_status_id,
    history_status AS history_status,
    history_location AS history_location,
    history_meta AS history_meta,
    history_actor_name AS history_actor_name,
    history_actor_role AS history_actor_role,
    history_remarks AS history_remarks,
    history_receiver_name AS history_receiver_name,
    history_reason AS history_reason,
    history_attachment AS history_attachment,
    history_created_name AS history_created_name,
    CASE WHEN regexp_full_match(history_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(history_created_at AS TIMESTAMP) END AS history_created_at,
    CASE WHEN regexp_full_match(history_action_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(history_action_created_at AS TIMESTAMP) END AS history_action_created_at,
    CASE WHEN regexp_full_match(process_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(process_created AS TIMESTAMP) END AS process_created,
    CASE WHEN regexp_full_match(process_finished, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(process_finished AS TIMESTAMP) END AS process_finished,
    user_process AS user_process,
    validation AS validation
  FROM piece_history_raw
  WHERE (coalesce(trim(stt_piece_id), '') = '' OR CASE WHEN regexp_full_match(stt_piece_id, '[+-]?[0-9]+') THEN TRY_CAST(stt_piece_id AS BIGINT) END IS NOT NULL)
    AND (coalesce(trim(stt_id), '') = '' OR CASE WHEN regexp_full_match(stt_id, '[+-]?[0-9]+') THEN TRY_CAST(stt_id AS BIGINT) END IS NOT NULL)
    AND (coalesce(trim(stt_piece_no), '') = '' OR CASE WHEN regexp_full_match(stt_piece_no, '[+-]?[0-9]+') THEN TRY_CAST(stt_piece_no AS BIGINT) END IS NOT NULL)
    AND (coalesce(trim(history_id), '') = '' OR CASE WHEN regexp_full_match(history_id, '[+-]?[0-9]+') THEN TRY_CAST(history_id AS BIGINT) END IS NOT NULL)
    AND (coalesce(trim(history_actor_id), '') = '' OR CASE WHEN regexp_full_match(history_actor_id, '[+-]?[0-9]+') THEN TRY_CAST(history_actor_id AS BIGINT) END IS NOT NULL)
    AND (coalesce(trim(history_created_by), '') = '' OR CASE WHEN regexp_full_match(history_created_by, '[+-]?[0-9]+') THEN TRY_CAST(history_created_by AS BIGINT) END IS NOT NULL)
    AND (coalesce(trim(history_reff_id), '') = '' OR CASE WHEN regexp_full_match(history_reff_id, '[+-]?[0-9]+') THEN TRY_CAST(history_reff_id AS BIGINT) END IS NOT NULL)
    AND (coalesce(trim(stt_piece_length), '') = '' OR CASE WHEN regexp_full_match(stt_piece_length, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_length AS DOUBLE) END IS NOT NULL)
    AND (coalesce(trim(stt_piece_width), '') = '' OR CASE WHEN regexp_full_match(stt_piece_width, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_width AS DOUBLE) END IS NOT NULL)
    AND (coalesce(trim(stt_piece_height), '') = '' OR CASE WHEN regexp_full_match(stt_piece_height, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_height AS DOUBLE) END IS NOT NULL)
    AND (coalesce(trim(stt_piece_gross_weight), '') = '' OR CASE WHEN regexp_full_match(stt_piece_gross_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_gross_weight AS DOUBLE) END IS NOT NULL)
    AND (coalesce(trim(stt_piece_volume_weight), '') = '' OR CASE WHEN regexp_full_match(stt_piece_volume_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(stt_piece_volume_weight AS DOUBLE) END IS NOT NULL)
    AND (coalesce(trim(history_created_at), '') = '' OR CASE WHEN regexp_full_match(history_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(history_created_at AS TIMESTAMP) END IS NOT NULL)
    AND (coalesce(trim(history_action_created_at), '') = '' OR CASE WHEN regexp_full_match(history_action_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(history_action_created_at AS TIMESTAMP) END IS NOT NULL)
    AND (coalesce(trim(process_created), '') = '' OR CASE WHEN regexp_full_match(process_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(process_created AS TIMESTAMP) END IS NOT NULL)
    AND (coalesce(trim(process_finished), '') = '' OR CASE WHEN regexp_full_match(process_finished, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(process_finished AS TIMESTAMP) END IS NOT NULL)
