-- News records arriving after the one-minute watermark has closed their minute window.
WITH bodies AS (
    SELECT partition, "offset", "timestamp", try(decode(value)) AS t FROM news_topic
), d AS (
    SELECT partition, "offset", "timestamp",
           CASE WHEN regexp_full_match(json_extract_string(t, '$.push_time'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.push_time') AS BIGINT) END AS push_s
    FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), w AS (
    SELECT *, max(push_s) OVER (ORDER BY "timestamp", partition, "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60 AS wm,
           push_s - ((push_s % 60) + 60) % 60 AS ws
    FROM d WHERE push_s IS NOT NULL
)
SELECT partition, "offset", to_timestamp(push_s) AS push_ts, to_timestamp(ws) AS window_start,
       to_timestamp(wm) AS watermark
FROM w WHERE wm IS NOT NULL AND ws + 60 <= wm
