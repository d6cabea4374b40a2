-- Per site: stories, distinct vendors, main vendor (ties to the smallest text) and its share.
WITH bodies AS (
    SELECT try(decode(value)) AS t FROM news_topic
), pairs AS (
    SELECT json_extract_string(t, '$.data.site_name') AS site_name, json_extract_string(t, '$.vendor') AS vendor,
           count(*) AS n
    FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_name ORDER BY n DESC, vendor ASC NULLS LAST) AS rk FROM pairs
)
SELECT site_name, CAST(sum(n) AS BIGINT) AS stories, count(vendor) AS vendors,
       max(vendor) FILTER (WHERE rk = 1) AS main_vendor,
       max(n) FILTER (WHERE rk = 1) / sum(n) AS main_share
FROM ranked GROUP BY site_name
