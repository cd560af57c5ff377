WITH hourly AS (
  SELECT year, month, day, hour, lang, name, CAST(sum(views) AS BIGINT) AS views
  FROM page_counts GROUP BY year, month, day, hour, lang, name),
tops AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month, day, hour, lang ORDER BY views DESC, name) AS rnk
    FROM hourly) r
  WHERE rnk <= 10),
per_hour AS (
  SELECT lang, name,
         (make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) - DATE '1970-01-01') * 24
           + CAST(substr(hour, 1, 2) AS INTEGER) AS h,
         CAST(sum(views) AS BIGINT) AS views
  FROM tops GROUP BY ALL),
runs AS (SELECT *, h - row_number() OVER (PARTITION BY lang, name ORDER BY h) AS run FROM per_hour)
SELECT lang, name,
       strftime(DATE '1970-01-01' + CAST(floor(min(h) / 24) AS INTEGER), '%Y%m%d') || lpad(CAST(min(h) % 24 AS VARCHAR), 2, '0') AS first_hour,
       strftime(DATE '1970-01-01' + CAST(floor(max(h) / 24) AS INTEGER), '%Y%m%d') || lpad(CAST(max(h) % 24 AS VARCHAR), 2, '0') AS last_hour,
       count(*) AS hours, CAST(sum(views) AS BIGINT) AS views
FROM runs GROUP BY lang, name, run
