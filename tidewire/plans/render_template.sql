-- Display label "{full_name} ({simple_name})", NULL shown as null.
SELECT name_id, coalesce(full_name, 'null') || ' (' || coalesce(simple_name, 'null') || ')' AS label FROM warehouse_names
