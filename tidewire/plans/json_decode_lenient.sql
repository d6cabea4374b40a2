-- News records decoded leniently: integers from numbers or digit strings, else NULL.
WITH bodies AS (
    SELECT partition, "offset", try(decode(value)) AS t FROM news_topic
), d AS (
    SELECT partition, "offset", t FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT partition, "offset",
       json_extract_string(t, '$.vendor') AS vendor, json_extract_string(t, '$.platform') AS platform,
       CASE WHEN regexp_full_match(json_extract_string(t, '$.push_time'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.push_time') AS BIGINT) END AS push_time,
       json_extract_string(t, '$.uuid') AS uuid, json_extract_string(t, '$.table_type') AS table_type,
       json_extract_string(t, '$.data.site_name') AS site_name,
       json_extract_string(t, '$.data.gather_time') AS gather_time,
       json_extract_string(t, '$.data.publish_time') AS publish_time,
       CASE WHEN regexp_full_match(json_extract_string(t, '$.data.repeat_count'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.data.repeat_count') AS INTEGER) END AS repeat_count,
       CASE WHEN regexp_full_match(json_extract_string(t, '$.data.comment_count'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.data.comment_count') AS INTEGER) END AS comment_count,
       CASE WHEN regexp_full_match(json_extract_string(t, '$.data.like_count'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.data.like_count') AS INTEGER) END AS like_count
FROM d
