WITH sums AS (
  SELECT lang, name,
         CAST(coalesce(sum(views) FILTER (WHERE year || month || day = '20240309'), 0) AS BIGINT) AS views_prev,
         CAST(coalesce(sum(views) FILTER (WHERE year || month || day = '20240310'), 0) AS BIGINT) AS views_curr
  FROM page_counts WHERE year || month || day IN ('20240309', '20240310') GROUP BY lang, name)
SELECT lang, name, views_prev, views_curr, growth, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, views_curr - views_prev AS growth,
         row_number() OVER (PARTITION BY lang ORDER BY views_curr - views_prev DESC, name) AS rnk
  FROM sums WHERE views_curr - views_prev > 0) r
WHERE rnk <= 10
