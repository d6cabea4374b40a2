-- Keyed sparse-JSON messages numbered within buckets name_id mod 1000.
WITH n AS (
    SELECT name_id, full_name, simple_name, CAST(((name_id % 1000) + 1000) % 1000 AS INTEGER) AS g,
           row_number() OVER (PARTITION BY ((name_id % 1000) + 1000) % 1000 ORDER BY name_id) - 1 AS i,
           (full_name IS NOT NULL AND full_name <> '') AS f_ok, (simple_name IS NOT NULL AND simple_name <> '') AS s_ok
    FROM warehouse_names
)
SELECT name_id, g, CAST(i AS VARCHAR) AS msg_key, CAST(i % 2 AS INTEGER) AS msg_partition,
       CASE WHEN f_ok AND s_ok THEN CAST(json_object('full_name', full_name, 'simple_name', simple_name) AS VARCHAR)
            WHEN f_ok THEN CAST(json_object('full_name', full_name) AS VARCHAR)
            WHEN s_ok THEN CAST(json_object('simple_name', simple_name) AS VARCHAR)
            ELSE '{}' END AS value
FROM n
