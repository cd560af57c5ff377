SELECT year, month, day, lang, name, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS rows
FROM page_counts GROUP BY year, month, day, lang, name
