WITH valid AS (
  SELECT line_id, file_id, f[1] AS lang, f[2] AS name,
         TRY_CAST(f[3] AS BIGINT) AS views, TRY_CAST(f[4] AS BIGINT) AS bytes
  FROM (SELECT line_id, file_id, line, string_split(line, ' ') AS f FROM count_lines) parts
  WHERE line <> '' AND len(f) = 4 AND f[1] <> '' AND f[2] <> ''
    AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
),
per_file AS (
  SELECT file_id, count(*) AS valid_lines,
         count(*) FILTER (WHERE contains(name, ':')) AS colon,
         count(*) FILTER (WHERE NOT contains(name, ':')) AS kept,
         CAST(coalesce(sum(views) FILTER (WHERE NOT contains(name, ':')), 0) AS BIGINT) AS views
  FROM valid GROUP BY file_id),
all_lines AS (SELECT file_id, count(*) AS lines FROM count_lines GROUP BY file_id)
SELECT h.file_id, h.path, h.delivered_at, coalesce(a.lines, 0) AS lines,
       coalesce(a.lines, 0) - coalesce(p.valid_lines, 0) AS invalid,
       coalesce(p.colon, 0) AS colon, coalesce(p.kept, 0) AS kept, CAST(coalesce(p.views, 0) AS BIGINT) AS views
FROM hour_files h LEFT JOIN all_lines a ON h.file_id = a.file_id LEFT JOIN per_file p ON h.file_id = p.file_id
