WITH valid AS (
  SELECT line_id, file_id, f[1] AS lang, f[2] AS name,
         TRY_CAST(f[3] AS BIGINT) AS views, TRY_CAST(f[4] AS BIGINT) AS bytes
  FROM (SELECT line_id, file_id, line, string_split(line, ' ') AS f FROM count_lines) parts
  WHERE line <> '' AND len(f) = 4 AND f[1] <> '' AND f[2] <> ''
    AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
),
sums AS (SELECT lang, CAST(sum(views) AS BIGINT) AS views,
                CAST(coalesce(sum(views) FILTER (WHERE contains(name, ':')), 0) AS BIGINT) AS colon_views
         FROM valid GROUP BY lang)
SELECT lang, views, colon_views, CASE WHEN views > 0 THEN CAST(colon_views AS DOUBLE) / views END AS share FROM sums
