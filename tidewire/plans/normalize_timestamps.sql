-- News text and epoch times as UTC instants and canonical UTC text, with the load date.
WITH bodies AS (
    SELECT partition, "offset", try(decode(value)) AS t FROM news_topic
), d AS (
    SELECT partition, "offset", json_extract_string(t, '$.data.gather_time') AS g,
           json_extract_string(t, '$.data.publish_time') AS p,
           CASE WHEN regexp_full_match(json_extract_string(t, '$.push_time'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.push_time') AS BIGINT) END AS push_s
    FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), e AS (
    SELECT partition, "offset", push_s,
           CASE WHEN regexp_full_match(g, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(epoch(try_strptime(replace(g, 'T', ' '), '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800 END AS gs,
           CASE WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(epoch(try_strptime(replace(p, 'T', ' '), '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800 END AS ps
    FROM d
)
SELECT partition, "offset", to_timestamp(gs) AS gather_ts, to_timestamp(ps) AS publish_ts,
       to_timestamp(push_s) AS push_ts, strftime(make_timestamp(gs * 1000000), '%Y-%m-%d %H:%M:%S') AS gather_text,
       current_date AS load_date
FROM e
