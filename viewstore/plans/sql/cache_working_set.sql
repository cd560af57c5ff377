WITH totals AS (
  SELECT lang, name, sum(views)::BIGINT AS views FROM page_counts GROUP BY lang, name HAVING sum(views) > 0
), running AS (
  SELECT lang, views, row_number() OVER w AS place, sum(views) OVER w AS up_to, sum(views) OVER (PARTITION BY lang) AS all_views
  FROM totals WINDOW w AS (PARTITION BY lang ORDER BY views DESC, name ROWS UNBOUNDED PRECEDING)
)
SELECT lang, count(*) AS pages, sum(views)::BIGINT AS views,
  min(place) FILTER (10 * up_to >= 5 * all_views) AS pages_50,
  min(place) FILTER (10 * up_to >= 9 * all_views) AS pages_90
FROM running GROUP BY lang
