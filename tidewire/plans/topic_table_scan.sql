-- The behaviour topic as a typed table with event time from epoch seconds.
WITH bodies AS (
    SELECT partition, "offset", try(decode(value)) AS t FROM behavior_topic
), typed AS (
    SELECT partition, "offset",
           CASE WHEN regexp_full_match(json_extract_string(t, '$.user_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.user_id') AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(json_extract_string(t, '$.item_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.item_id') AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(json_extract_string(t, '$.category_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.category_id') AS BIGINT) END AS category_id,
           json_extract_string(t, '$.behavior') AS behavior,
           CASE WHEN regexp_full_match(json_extract_string(t, '$.ts'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.ts') AS BIGINT) END AS ts
    FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT *, CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(ts) END AS event_time FROM typed
