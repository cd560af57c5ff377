SELECT lang, name, CAST(sum(views) AS BIGINT) AS views FROM page_counts GROUP BY lang, name
