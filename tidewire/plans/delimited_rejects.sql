-- Campaign lines the loader rejects: too few tokens, or a bad integer token.
WITH lines AS (
    SELECT file_name, line_no, value, string_split(regexp_replace(value, ';+$', ''), ';') AS tok
    FROM bank_lines WHERE NOT starts_with(value, '"age"')
), r AS (
    SELECT *, CASE WHEN len(tok) < 17 THEN 'short_line'
                   WHEN NOT (regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS INTEGER) IS NOT NULL
                         AND regexp_full_match(tok[12], '[+-]?[0-9]+') AND TRY_CAST(tok[12] AS INTEGER) IS NOT NULL
                         AND regexp_full_match(tok[13], '[+-]?[0-9]+') AND TRY_CAST(tok[13] AS INTEGER) IS NOT NULL
                         AND regexp_full_match(tok[14], '[+-]?[0-9]+') AND TRY_CAST(tok[14] AS INTEGER) IS NOT NULL
                         AND regexp_full_match(tok[15], '[+-]?[0-9]+') AND TRY_CAST(tok[15] AS INTEGER) IS NOT NULL)
                   THEN 'bad_integer' END AS reason
    FROM lines
)
SELECT file_name, line_no, reason, value FROM r WHERE reason IS NOT NULL
