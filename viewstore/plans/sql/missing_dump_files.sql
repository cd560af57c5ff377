WITH files AS (
  SELECT file_id, path, delivered_at,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})', 1) AS year,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})', 2) AS month,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})', 3) AS day,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})', 4) AS hour
  FROM hour_files
),
d AS (SELECT file_id, regexp_extract(path, '(^|/)dumps/([^/]+)/', 2) AS cluster,
             make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                            CAST(substr(hour, 1, 2) AS BIGINT), 0, 0) AS clock FROM files),
non_empty AS (SELECT DISTINCT cluster, clock FROM d WHERE file_id IN (SELECT file_id FROM count_lines)),
grid AS (SELECT c.cluster, unnest(generate_series((SELECT min(clock) FROM d), (SELECT max(clock) FROM d), INTERVAL 1 HOUR)) AS clock
         FROM (SELECT DISTINCT cluster FROM d) c)
SELECT cluster, strftime(clock, '%Y') AS year, strftime(clock, '%m') AS month, strftime(clock, '%d') AS day,
       strftime(clock, '%H') AS hh
FROM grid g WHERE NOT EXISTS (SELECT 1 FROM non_empty n WHERE n.cluster = g.cluster AND n.clock = g.clock)
