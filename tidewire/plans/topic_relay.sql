-- User and item ids of every decodable behaviour record, as relayed and decoded again.
WITH bodies AS (
    SELECT try(decode(value)) AS t FROM behavior_topic
)
SELECT CASE WHEN regexp_full_match(json_extract_string(t, '$.user_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.user_id') AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(json_extract_string(t, '$.item_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.item_id') AS BIGINT) END AS item_id
FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
