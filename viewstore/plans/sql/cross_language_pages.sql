WITH kept AS (SELECT * FROM page_counts WHERE name <> 'Main_Page'),
ranked AS (
  SELECT lang, name, views, row_number() OVER (PARTITION BY lang ORDER BY views DESC, name) AS rnk
  FROM (SELECT lang, name, CAST(sum(views) AS BIGINT) AS views FROM kept GROUP BY lang, name) totals
)
SELECT name, count(*) AS langs, CAST(sum(views) AS BIGINT) AS views FROM ranked WHERE rnk <= 10 GROUP BY name
