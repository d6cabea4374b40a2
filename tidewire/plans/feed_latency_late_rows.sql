-- Feed latency per minute, vendor and site over only the stories a one-minute watermark drops.
WITH bodies AS (
    SELECT "timestamp", partition, "offset", try(decode(value)) AS t FROM news_topic
), stories AS (
    SELECT "timestamp", partition, "offset",
           json_extract_string(t, '$.vendor') AS vendor, json_extract_string(t, '$.data.site_name') AS site_name,
           CASE WHEN regexp_full_match(json_extract_string(t, '$.push_time'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(t, '$.push_time') AS BIGINT) END AS push_s,
           json_extract_string(t, '$.data.gather_time') AS gather_text,
           json_extract_string(t, '$.data.publish_time') AS publish_text
    FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), marked AS (
    SELECT *, max(push_s) OVER (ORDER BY "timestamp", partition, "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60 AS wm
    FROM stories WHERE push_s IS NOT NULL
), late AS (
    SELECT vendor, site_name, push_s,
           CASE WHEN regexp_full_match(gather_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(epoch(try_strptime(gather_text, '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800 END AS gather_s,
           CASE WHEN regexp_full_match(publish_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(epoch(try_strptime(publish_text, '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800 END AS publish_s
    FROM marked WHERE wm IS NOT NULL AND push_s - ((push_s % 60) + 60) % 60 + 60 <= wm
), delays AS (
    SELECT vendor, site_name, push_s - ((push_s + 28800) % 60 + 60) % 60 AS window_s,
           gather_s - publish_s AS gather_d, push_s - gather_s AS report_d, 1773619200 - push_s AS push_d
    FROM late
)
SELECT make_timestamp((window_s + 28800) * 1000000) AS start_push_time, vendor, site_name,
       count(*) AS "count",
       CAST(sum(gather_d) // count(gather_d) AS BIGINT) AS gather_delay,
       CAST(sum(report_d) // count(report_d) AS BIGINT) AS report_delay,
       CAST(sum(push_d) // count(push_d) AS BIGINT) AS push_delay
FROM delays
GROUP BY window_s, vendor, site_name
