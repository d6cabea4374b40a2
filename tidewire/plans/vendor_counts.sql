-- Per vendor: news records carrying a push time, tagged with a constant.
WITH bodies AS (
    SELECT try(decode(value)) AS t FROM news_topic
), stories AS (
    SELECT json_extract_string(t, '$.vendor') AS vendor,
           CASE WHEN regexp_full_match(json_extract_string(t, '$.push_time'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(t, '$.push_time') AS BIGINT) END AS push_s
    FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT vendor, count(push_s) AS counts, 'aaa' AS uio FROM stories GROUP BY vendor
