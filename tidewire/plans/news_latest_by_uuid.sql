-- Latest arrival (timestamp, partition, offset) of every story uuid.
WITH bodies AS (
    SELECT "timestamp", partition, "offset", try(decode(value)) AS t FROM news_topic
), d AS (
    SELECT *, json_extract_string(t, '$.uuid') AS uuid FROM bodies
    WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
    FROM d WHERE uuid IS NOT NULL
)
SELECT uuid, partition, "offset", json_extract_string(t, '$.vendor') AS vendor,
       json_extract_string(t, '$.data.site_name') AS site_name, json_extract_string(t, '$.data.title') AS title,
       CASE WHEN regexp_full_match(json_extract_string(t, '$.data.repeat_count'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.data.repeat_count') AS INTEGER) END AS repeat_count,
       CASE WHEN regexp_full_match(json_extract_string(t, '$.push_time'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.push_time') AS BIGINT) END AS push_time
FROM ranked WHERE rn = 1
