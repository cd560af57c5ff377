WITH totals AS (SELECT lang, name, CAST(sum(views) AS BIGINT) AS views FROM page_counts GROUP BY lang, name)
SELECT lang, name, views, CAST(dense_rank() OVER (PARTITION BY lang ORDER BY views DESC) AS INTEGER) AS rank FROM totals
