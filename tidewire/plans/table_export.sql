-- The 10,000 smallest name ids as keyed sparse-JSON messages, numbered within buckets r1 mod 1000.
WITH head AS (
    SELECT *, row_number() OVER (ORDER BY name_id) AS r1 FROM warehouse_names ORDER BY name_id LIMIT 10000
), n AS (
    SELECT *, CAST(r1 % 1000 AS INTEGER) AS g,
           row_number() OVER (PARTITION BY r1 % 1000 ORDER BY r1) - 1 AS i,
           (full_name IS NOT NULL AND full_name <> '') AS f_ok, (simple_name IS NOT NULL AND simple_name <> '') AS s_ok
    FROM head
)
SELECT g, CAST(i AS VARCHAR) AS msg_key, CAST(i % 2 AS INTEGER) AS msg_partition,
       CASE WHEN f_ok AND s_ok THEN CAST(json_object('full_name', full_name, 'simple_name', simple_name) AS VARCHAR)
            WHEN f_ok THEN CAST(json_object('full_name', full_name) AS VARCHAR)
            WHEN s_ok THEN CAST(json_object('simple_name', simple_name) AS VARCHAR)
            ELSE '{}' END AS value
FROM n
