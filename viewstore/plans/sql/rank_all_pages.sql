WITH ranked AS (
  SELECT lang, name, views, row_number() OVER (PARTITION BY lang ORDER BY views DESC, name) AS rnk
  FROM (SELECT lang, name, CAST(sum(views) AS BIGINT) AS views FROM page_counts GROUP BY lang, name) totals
)
SELECT lang, name, views, CAST(rnk AS INTEGER) AS rank FROM ranked
