-- Records of the five topics whose body does not decode to the shape of its topic, with the reason.
WITH src AS (
    SELECT topic, partition, "offset", value, 'OBJECT' AS shape FROM news_topic
    UNION ALL SELECT topic, partition, "offset", value, 'OBJECT' FROM track_topic
    UNION ALL SELECT topic, partition, "offset", value, 'OBJECT' FROM behavior_topic
    UNION ALL SELECT topic, partition, "offset", value, 'OBJECT' FROM doc_topic
    UNION ALL SELECT topic, partition, "offset", value, 'ARRAY' FROM batch_topic
), d AS (
    SELECT *, try(decode(value)) AS t FROM src
), r AS (
    SELECT topic, partition, "offset",
           CASE WHEN octet_length(value) = 0 THEN 'empty'
                WHEN t IS NULL THEN 'not_utf8'
                WHEN NOT json_valid(t) THEN 'not_json'
                WHEN json_type(t) <> shape THEN 'wrong_shape' END AS reason
    FROM d
)
SELECT * FROM r WHERE reason IS NOT NULL
