-- Empty full names become NULL; NULL short names become a hyphen.
SELECT name_id, nullif(full_name, '') AS full_name, coalesce(simple_name, '-') AS simple_name FROM warehouse_names
