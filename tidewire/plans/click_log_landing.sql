-- Decoded clicks as landed per partition day and read back.
WITH bodies AS (
    SELECT try(decode(value)) AS t FROM track_topic
)
SELECT json_extract_string(t, '$.account_id') AS account_id, json_extract_string(t, '$.client_ip') AS client_ip,
       json_extract_string(t, '$.client_info') AS client_info, json_extract_string(t, '$.action') AS action,
       json_extract_string(t, '$.gpm') AS gpm,
       CASE WHEN regexp_full_match(json_extract_string(t, '$.c_time'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(t, '$.c_time') AS BIGINT) END AS c_time,
       json_extract_string(t, '$.udata') AS udata, json_extract_string(t, '$.position') AS position,
       json_extract_string(t, '$.network') AS network, json_extract_string(t, '$.p_dt') AS p_dt
FROM bodies WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
