-- Value under key flink of the map, and under inner_map then key of the map of maps.
WITH bodies AS (
    SELECT try(decode(value)) AS t FROM doc_topic
), d AS (
    SELECT t, json_extract_string(t, '$.map.flink') AS f, json_extract_string(t, '$.mapinmap.inner_map.key') AS k
    FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT CASE WHEN regexp_full_match(json_extract_string(t, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(t, '$.map') = 'OBJECT' AND regexp_full_match(f, '-?[0-9]+') THEN TRY_CAST(f AS BIGINT) END AS flink,
       CASE WHEN json_type(t, '$.mapinmap.inner_map') = 'OBJECT' AND regexp_full_match(k, '-?[0-9]+') THEN TRY_CAST(k AS INTEGER) END AS "key"
FROM d
