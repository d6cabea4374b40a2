-- Year-quarter, date plus 7 days, arrival millisecond and story age of news with a push time.
WITH bodies AS (
    SELECT partition, "offset", "timestamp", try(decode(value)) AS t FROM news_topic
), d AS (
    SELECT partition, "offset", "timestamp",
           CASE WHEN regexp_full_match(json_extract_string(t, '$.push_time'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.push_time') AS BIGINT) END AS push_s,
           json_extract_string(t, '$.data.publish_time') AS pub
    FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), e AS (
    SELECT *, CAST(make_timestamp(push_s * 1000000) AS DATE) AS push_date,
           push_s - CASE WHEN regexp_full_match(pub, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN CAST(epoch(try_strptime(pub, '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800 END AS age
    FROM d WHERE push_s IS NOT NULL
)
SELECT partition, "offset",
       CAST(year(push_date) AS VARCHAR) || CAST(quarter(push_date) AS VARCHAR) AS year_quarter,
       CAST(push_date + INTERVAL 7 DAY AS DATE) AS shifted_date,
       CAST(millisecond("timestamp") % 1000 AS INTEGER) AS millisecond,
       CASE WHEN age >= 0 THEN lpad(CAST(age // 3600 AS VARCHAR), 2, '0') || ':' ||
                               lpad(CAST((age % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
                               lpad(CAST(age % 60 AS VARCHAR), 2, '0') END AS age_hms
FROM e
