-- Messages of the batch records at or past the loader group's stored offsets, one row per object element.
WITH taken AS (
    SELECT b.partition, b."offset", try(decode(b.value)) AS t
    FROM batch_topic b
    LEFT JOIN (SELECT * FROM offset_ledger WHERE topic_group = 'batch_msgs_loader') l ON l.partition_num = b.partition
    WHERE b."offset" >= coalesce(l.offsets, 0)
), d AS (
    SELECT partition, "offset", t FROM taken WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'ARRAY'
), e AS (
    SELECT partition, "offset", CAST(i AS INTEGER) AS pos, json_extract(t, '$[' || i || ']') AS el
    FROM d, range(0, CAST(json_array_length(t) AS BIGINT)) r(i)
)
SELECT partition, "offset", pos, json_extract_string(el, '$.id') AS id, json_extract_string(el, '$.name') AS name,
       json_extract_string(el, '$.desc') AS "desc",
       CASE WHEN regexp_full_match(json_extract_string(el, '$.time'), '-?[0-9]+')
            THEN make_timestamp(TRY_CAST(json_extract_string(el, '$.time') AS BIGINT) * 1000) END AS "time"
FROM e WHERE json_type(el) = 'OBJECT'
