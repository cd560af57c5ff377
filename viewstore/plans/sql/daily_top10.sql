WITH totals AS (
  SELECT year, month, day, lang, name, CAST(sum(views) AS BIGINT) AS views
  FROM page_counts GROUP BY year, month, day, lang, name)
SELECT year, month, day, lang, name, views, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, day, lang ORDER BY views DESC, name) AS rnk FROM totals) r
WHERE rnk <= 10
