SELECT year, month, day, hour, count(*) AS rows, CAST(sum(views) AS BIGINT) AS views,
       count(DISTINCT lang) AS langs, count(DISTINCT (lang, name)) AS pages,
       count(*) FILTER (WHERE bytes IS NULL) AS null_bytes
FROM page_counts GROUP BY year, month, day, hour
