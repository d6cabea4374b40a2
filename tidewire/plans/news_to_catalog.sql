-- Decoded news headers as appended to the catalog table.
WITH bodies AS (
    SELECT try(decode(value)) AS t FROM news_topic
)
SELECT json_extract_string(t, '$.vendor') AS vendor, json_extract_string(t, '$.uuid') AS uuid,
       json_extract_string(t, '$.data.site_name') AS site_name,
       CASE WHEN regexp_full_match(json_extract_string(t, '$.push_time'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(t, '$.push_time') AS BIGINT) END AS push_time
FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
