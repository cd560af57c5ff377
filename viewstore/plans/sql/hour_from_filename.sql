WITH files AS (
  SELECT file_id, path, delivered_at,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})', 1) AS year,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})', 2) AS month,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})', 3) AS day,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})', 4) AS hour
  FROM hour_files
)
SELECT file_id, path, year, month, day, hour FROM files
