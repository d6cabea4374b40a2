-- Empty and blank cells per text column of the warehouse table, and rows where any or all are so.
WITH f AS (
    SELECT (full_name IS NULL OR full_name = '') AS e1,
           (simple_name IS NULL OR simple_name = '') AS e2,
           (full_name IS NULL OR regexp_full_match(full_name, '[\t\n\x0B\f\r\x1C-\x1F\p{Z}\x{FEFF}]*')) AS b1,
           (simple_name IS NULL OR regexp_full_match(simple_name, '[\t\n\x0B\f\r\x1C-\x1F\p{Z}\x{FEFF}]*')) AS b2
    FROM warehouse_names
)
SELECT 'full_name' AS column_name, count_if(e1) AS empty_cells, count_if(b1) AS blank_cells FROM f
UNION ALL SELECT 'simple_name', count_if(e2), count_if(b2) FROM f
UNION ALL SELECT '*any*', count_if(e1 OR e2), count_if(b1 OR b2) FROM f
UNION ALL SELECT '*all*', count_if(e1 AND e2), count_if(b1 AND b2) FROM f
