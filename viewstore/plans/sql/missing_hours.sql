WITH present AS (
  SELECT DISTINCT make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                                 CAST(substr(hour, 1, 2) AS BIGINT), 0, 0) AS clock
  FROM page_counts),
grid AS (
  SELECT unnest(generate_series((SELECT min(clock) FROM present), (SELECT max(clock) FROM present), INTERVAL 1 HOUR)) AS clock)
SELECT strftime(clock, '%Y') AS year, strftime(clock, '%m') AS month, strftime(clock, '%d') AS day,
       strftime(clock, '%H') AS hh
FROM grid WHERE clock NOT IN (SELECT clock FROM present)
