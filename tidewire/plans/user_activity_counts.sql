-- Records per non-NULL user id of the behaviour topic.
WITH bodies AS (
    SELECT try(decode(value)) AS t FROM behavior_topic
), users AS (
    SELECT CASE WHEN regexp_full_match(json_extract_string(t, '$.user_id'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(t, '$.user_id') AS BIGINT) END AS user_id
    FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT user_id, count(*) AS counts FROM users WHERE user_id IS NOT NULL GROUP BY user_id
