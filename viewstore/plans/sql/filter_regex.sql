WITH valid AS (
  SELECT line_id, file_id, f[1] AS lang, f[2] AS name,
         TRY_CAST(f[3] AS BIGINT) AS views, TRY_CAST(f[4] AS BIGINT) AS bytes
  FROM (SELECT line_id, file_id, line, string_split(line, ' ') AS f FROM count_lines) parts
  WHERE line <> '' AND len(f) = 4 AND f[1] <> '' AND f[2] <> ''
    AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
)
SELECT line_id, lang, name, views, bytes FROM valid
WHERE NOT (contains(name, ':') AND NOT contains(name, chr(10)) AND NOT contains(name, chr(13))
           AND NOT contains(name, chr(133)) AND NOT contains(name, chr(8232)) AND NOT contains(name, chr(8233)))
