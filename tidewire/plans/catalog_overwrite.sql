-- The catalog table after the overwrite: exactly the warehouse rows.
SELECT name_id, full_name, simple_name FROM warehouse_names
