-- Page views, exact unique addresses and latest click minute per partition day.
WITH bodies AS (
    SELECT try(decode(value)) AS t FROM track_topic
), clicks AS (
    SELECT json_extract_string(t, '$.p_dt') AS summary_date,
           json_extract_string(t, '$.client_ip') AS client_ip,
           CASE WHEN regexp_full_match(json_extract_string(t, '$.c_time'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(t, '$.c_time') AS BIGINT) END AS c_time
    FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT summary_date,
       strftime(make_timestamp((max(c_time) + 28800) * 1000000), '%H:%M') AS summary_min,
       count(client_ip) AS pv, count(DISTINCT client_ip) AS uv,
       strftime(now(), '%Y-%m-%d %H:%M:%S') AS current_times
FROM clicks GROUP BY summary_date
