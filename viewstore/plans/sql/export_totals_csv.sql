SELECT lang, name, CAST(sum(views) AS BIGINT) AS cum_views FROM page_counts GROUP BY lang, name
