-- The 10,000 smallest name ids, numbered, gathered per bucket r1 mod 1000 as ordered name maps.
WITH head AS (
    SELECT *, row_number() OVER (ORDER BY name_id) AS r1 FROM warehouse_names ORDER BY name_id LIMIT 10000
)
SELECT CAST(r1 % 1000 AS INTEGER) AS g,
       list(MAP {'full_name': full_name, 'simple_name': simple_name} ORDER BY r1) AS rows
FROM head GROUP BY r1 % 1000
