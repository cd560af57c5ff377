SELECT year, month, day, hour, lang, CAST(sum(views) AS BIGINT) AS views,
       count(DISTINCT name) AS pages, count(*) AS rows
FROM page_counts GROUP BY year, month, day, hour, lang
