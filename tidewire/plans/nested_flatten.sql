-- Nested documents flattened to id, name, date, a struct field and the first array element's field.
WITH bodies AS (
    SELECT try(decode(value)) AS t FROM doc_topic
), d AS (
    SELECT t, json_extract_string(t, '$.date1') AS date1, json_extract(t, '$.arr') AS arr
    FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT CASE WHEN regexp_full_match(json_extract_string(t, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.id') AS BIGINT) END AS id,
       json_extract_string(t, '$.name') AS name,
       CASE WHEN regexp_full_match(date1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date1, '%Y-%m-%d') AS DATE) END AS date1,
       CASE WHEN json_type(t, '$.obj') = 'OBJECT' THEN json_extract_string(t, '$.obj.str1') END AS str1,
       CASE WHEN json_type(arr) = 'ARRAY' AND json_type(arr, '$[0]') = 'OBJECT' THEN json_extract_string(arr, '$[0].f1') END AS f1,
       'a1' AS flink, 'a2' AS "key"
FROM d
