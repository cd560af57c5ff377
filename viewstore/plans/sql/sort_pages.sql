WITH totals AS (SELECT lang, name, CAST(sum(views) AS BIGINT) AS views FROM page_counts GROUP BY lang, name)
SELECT lang, name, views, CAST(row_number() OVER (ORDER BY lang, views, name) AS BIGINT) AS pos FROM totals
