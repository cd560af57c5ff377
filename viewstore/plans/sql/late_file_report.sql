WITH files AS (
  SELECT file_id, path, delivered_at,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})', 1) AS year,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})', 2) AS month,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})', 3) AS day,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})', 4) AS hour
  FROM hour_files
),
timed AS (
  SELECT file_id, path, delivered_at,
         make_timestamptz(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                          CAST(substr(hour, 1, 2) AS BIGINT), 0, 0, 'UTC') AS hour_start
  FROM files)
SELECT file_id, path, hour_start, delivered_at,
       CAST(floor((epoch_us(delivered_at) - epoch_us(hour_start) - 3600000000) / 60000000) AS BIGINT) AS late_minutes
FROM timed WHERE epoch_us(delivered_at) - epoch_us(hour_start) - 3600000000 > 3600000000
