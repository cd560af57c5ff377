SELECT lang, views, CAST(row_number() OVER (ORDER BY views DESC, lang) AS INTEGER) AS rank
FROM (SELECT lang, CAST(sum(views) AS BIGINT) AS views FROM page_counts GROUP BY lang) t
