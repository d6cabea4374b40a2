-- Views and visitors accumulated within each partition day, per minute with clicks.
WITH bodies AS (
    SELECT try(decode(value)) AS t FROM track_topic
), clicks AS (
    SELECT json_extract_string(t, '$.p_dt') AS summary_date,
           json_extract_string(t, '$.client_ip') AS client_ip,
           CASE WHEN regexp_full_match(json_extract_string(t, '$.c_time'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(t, '$.c_time') AS BIGINT) END AS c_time
    FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), minutes AS (
    SELECT summary_date, client_ip, strftime(make_timestamp((c_time + 28800) * 1000000), '%H:%M') AS summary_min
    FROM clicks WHERE c_time IS NOT NULL
), keys AS (
    SELECT DISTINCT summary_date, summary_min FROM minutes
)
SELECT k.summary_date, k.summary_min,
       (SELECT count(m.client_ip) FROM minutes m
         WHERE m.summary_date IS NOT DISTINCT FROM k.summary_date AND m.summary_min <= k.summary_min) AS pv,
       (SELECT count(DISTINCT m.client_ip) FROM minutes m
         WHERE m.summary_date IS NOT DISTINCT FROM k.summary_date AND m.summary_min <= k.summary_min) AS uv,
       strftime(now(), '%Y-%m-%d %H:%M:%S') AS current_times
FROM keys k
