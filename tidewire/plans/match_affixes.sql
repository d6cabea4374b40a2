-- Full names starting with "the" or ending with a company suffix, ignoring case.
SELECT name_id,
       coalesce(starts_with(lower(full_name), 'the'), false) AS starts_match,
       coalesce(ends_with(lower(full_name), 'co., ltd.') OR ends_with(lower(full_name), 'group')
                OR ends_with(lower(full_name), '有限公司'), false) AS ends_match
FROM warehouse_names
