WITH parsed AS (
  SELECT line_id, file_id, line, string_split(line, ' ') AS f FROM count_lines),
reasons AS (
  SELECT line_id, file_id, line,
         CASE WHEN line = '' THEN 'blank'
              WHEN len(f) <> 4 THEN 'field_count'
              WHEN f[1] = '' OR f[2] = '' THEN 'empty_field'
              WHEN NOT regexp_full_match(f[3], '-?[0-9]+') OR NOT regexp_full_match(f[4], '-?[0-9]+')
                   OR TRY_CAST(f[3] AS BIGINT) IS NULL OR TRY_CAST(f[4] AS BIGINT) IS NULL THEN 'bad_number'
         END AS reason
  FROM parsed)
SELECT r.line_id, r.file_id, h.path, r.line, r.reason
FROM reasons r LEFT JOIN hour_files h ON r.file_id = h.file_id
WHERE r.reason IS NOT NULL
