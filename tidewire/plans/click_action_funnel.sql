-- Per partition day and folded action: clicks, page views and exact visitors.
WITH bodies AS (
    SELECT try(decode(value)) AS t FROM track_topic
), clicks AS (
    SELECT json_extract_string(t, '$.p_dt') AS summary_date,
           lower(trim(json_extract_string(t, '$.action'))) AS action,
           json_extract_string(t, '$.client_ip') AS client_ip
    FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT summary_date, action, count(*) AS clicks, count(client_ip) AS pv, count(DISTINCT client_ip) AS uv
FROM clicks GROUP BY summary_date, action
