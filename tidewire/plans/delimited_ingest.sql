-- Campaign lines split at every semicolon into 17 typed columns; rejected lines left out.
WITH lines AS (
    SELECT file_name, line_no, value, string_split(regexp_replace(value, ';+$', ''), ';') AS tok
    FROM bank_lines WHERE NOT starts_with(value, '"age"')
), ok AS (
    SELECT * FROM lines
    WHERE len(tok) >= 17
      AND regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS INTEGER) IS NOT NULL
      AND regexp_full_match(tok[12], '[+-]?[0-9]+') AND TRY_CAST(tok[12] AS INTEGER) IS NOT NULL
      AND regexp_full_match(tok[13], '[+-]?[0-9]+') AND TRY_CAST(tok[13] AS INTEGER) IS NOT NULL
      AND regexp_full_match(tok[14], '[+-]?[0-9]+') AND TRY_CAST(tok[14] AS INTEGER) IS NOT NULL
      AND regexp_full_match(tok[15], '[+-]?[0-9]+') AND TRY_CAST(tok[15] AS INTEGER) IS NOT NULL
)
SELECT file_name, line_no, CAST(tok[1] AS INTEGER) AS age,
       CASE WHEN starts_with(tok[2], '"') THEN substr(tok[2], 2, greatest(length(tok[2]) - 2, 0)) ELSE tok[2] END AS job,
       CASE WHEN starts_with(tok[3], '"') THEN substr(tok[3], 2, greatest(length(tok[3]) - 2, 0)) ELSE tok[3] END AS marital,
       CASE WHEN starts_with(tok[4], '"') THEN substr(tok[4], 2, greatest(length(tok[4]) - 2, 0)) ELSE tok[4] END AS education,
       CASE WHEN starts_with(tok[5], '"') THEN substr(tok[5], 2, greatest(length(tok[5]) - 2, 0)) ELSE tok[5] END AS "default",
       CASE WHEN starts_with(tok[6], '"') THEN substr(tok[6], 2, greatest(length(tok[6]) - 2, 0)) ELSE tok[6] END AS balance,
       CASE WHEN starts_with(tok[7], '"') THEN substr(tok[7], 2, greatest(length(tok[7]) - 2, 0)) ELSE tok[7] END AS housing,
       CASE WHEN starts_with(tok[8], '"') THEN substr(tok[8], 2, greatest(length(tok[8]) - 2, 0)) ELSE tok[8] END AS loan,
       CASE WHEN starts_with(tok[9], '"') THEN substr(tok[9], 2, greatest(length(tok[9]) - 2, 0)) ELSE tok[9] END AS contact,
       CASE WHEN starts_with(tok[10], '"') THEN substr(tok[10], 2, greatest(length(tok[10]) - 2, 0)) ELSE tok[10] END AS "day",
       CASE WHEN starts_with(tok[11], '"') THEN substr(tok[11], 2, greatest(length(tok[11]) - 2, 0)) ELSE tok[11] END AS "month",
       CAST(tok[12] AS INTEGER) AS duration, CAST(tok[13] AS INTEGER) AS campaign,
       CAST(tok[14] AS INTEGER) AS pdays, CAST(tok[15] AS INTEGER) AS previous,
       CASE WHEN starts_with(tok[16], '"') THEN substr(tok[16], 2, greatest(length(tok[16]) - 2, 0)) ELSE tok[16] END AS poutcome,
       CASE WHEN starts_with(tok[17], '"') THEN substr(tok[17], 2, greatest(length(tok[17]) - 2, 0)) ELSE tok[17] END AS y
FROM ok
