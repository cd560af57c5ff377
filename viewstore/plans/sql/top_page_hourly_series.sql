WITH ranked AS (
  SELECT lang, name, views, row_number() OVER (PARTITION BY lang ORDER BY views DESC, name) AS rnk
  FROM (SELECT lang, name, CAST(sum(views) AS BIGINT) AS views FROM page_counts GROUP BY lang, name) totals
),
leaders AS (SELECT lang, name FROM ranked WHERE rnk <= 10)
SELECT p.lang, p.name, year, month, day, hour, CAST(sum(views) AS BIGINT) AS views
FROM page_counts p JOIN leaders l ON p.lang = l.lang AND p.name = l.name
GROUP BY p.lang, p.name, year, month, day, hour
