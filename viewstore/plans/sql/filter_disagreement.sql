WITH valid AS (
  SELECT line_id, file_id, f[1] AS lang, f[2] AS name,
         TRY_CAST(f[3] AS BIGINT) AS views, TRY_CAST(f[4] AS BIGINT) AS bytes
  FROM (SELECT line_id, file_id, line, string_split(line, ' ') AS f FROM count_lines) parts
  WHERE line <> '' AND len(f) = 4 AND f[1] <> '' AND f[2] <> ''
    AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
),
flags AS (SELECT lang, name, views, NOT contains(name, ':') AS colon_keeps, NOT (starts_with(name, 'Special:') OR starts_with(name, 'Image:') OR starts_with(name, 'Template:') OR starts_with(name, 'User:') OR starts_with(name, 'MediaWiki:') OR starts_with(name, 'File:') OR starts_with(name, 'Meta:') OR starts_with(name, 'Talk:') OR starts_with(name, 'Wikipedia:') OR starts_with(name, 'Wikinews:') OR starts_with(name, '404_error')) AS prefix_keeps FROM valid)
SELECT lang, name, colon_keeps, prefix_keeps, CAST(sum(views) AS BIGINT) AS views
FROM flags WHERE colon_keeps <> prefix_keeps GROUP BY lang, name, colon_keeps, prefix_keeps
