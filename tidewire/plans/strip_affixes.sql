-- News URLs without the https:// prefix and the .shtml suffix.
WITH bodies AS (
    SELECT partition, "offset", try(decode(value)) AS t FROM news_topic
), d AS (
    SELECT partition, "offset", json_extract_string(t, '$.data.news_url') AS u FROM bodies
    WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), p AS (
    SELECT partition, "offset", CASE WHEN starts_with(u, 'https://') THEN substr(u, 9) ELSE u END AS u FROM d
)
SELECT partition, "offset", CASE WHEN ends_with(u, '.shtml') THEN left(u, length(u) - 6) ELSE u END AS url_path FROM p
