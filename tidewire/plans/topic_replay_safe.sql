-- Earliest arrival of every story uuid, with its body as text.
WITH bodies AS (
    SELECT "timestamp", partition, "offset", try(decode(value)) AS t FROM news_topic
), d AS (
    SELECT *, json_extract_string(t, '$.uuid') AS uuid FROM bodies
    WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY "timestamp", partition, "offset") AS rn
    FROM d WHERE uuid IS NOT NULL
)
SELECT uuid, partition, "offset", t AS value FROM ranked WHERE rn = 1
