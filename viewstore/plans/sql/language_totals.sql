SELECT lang, CAST(sum(views) AS BIGINT) AS views, CAST(sum(bytes) AS BIGINT) AS bytes,
       count(DISTINCT name) AS pages, count(*) AS rows
FROM page_counts GROUP BY lang
