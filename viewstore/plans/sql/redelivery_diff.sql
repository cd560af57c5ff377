WITH valid AS (
  SELECT line_id, file_id, f[1] AS lang, f[2] AS name,
         TRY_CAST(f[3] AS BIGINT) AS views, TRY_CAST(f[4] AS BIGINT) AS bytes
  FROM (SELECT line_id, file_id, line, string_split(line, ' ') AS f FROM count_lines) parts
  WHERE line <> '' AND len(f) = 4 AND f[1] <> '' AND f[2] <> ''
    AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
),
ordered AS (
  SELECT path, file_id,
         row_number() OVER (PARTITION BY path ORDER BY delivered_at, file_id) AS first_pick,
         row_number() OVER (PARTITION BY path ORDER BY delivered_at DESC, file_id DESC) AS last_pick,
         count(*) OVER (PARTITION BY path) AS deliveries
  FROM hour_files),
old_side AS (SELECT o.path, v.lang, v.name, CAST(sum(v.views) AS BIGINT) AS views
             FROM ordered o JOIN valid v ON o.file_id = v.file_id WHERE o.deliveries >= 2 AND o.first_pick = 1
             GROUP BY o.path, v.lang, v.name),
new_side AS (SELECT o.path, v.lang, v.name, CAST(sum(v.views) AS BIGINT) AS views
             FROM ordered o JOIN valid v ON o.file_id = v.file_id WHERE o.deliveries >= 2 AND o.last_pick = 1
             GROUP BY o.path, v.lang, v.name)
SELECT coalesce(a.path, b.path) AS path, coalesce(a.lang, b.lang) AS lang, coalesce(a.name, b.name) AS name,
       a.views AS old_views, b.views AS new_views
FROM old_side a FULL OUTER JOIN new_side b ON a.path = b.path AND a.lang = b.lang AND a.name = b.name
WHERE a.views IS DISTINCT FROM b.views
