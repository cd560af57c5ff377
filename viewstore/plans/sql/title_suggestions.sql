WITH totals AS (
  SELECT lang, name, sum(views)::BIGINT AS views FROM page_counts GROUP BY lang, name
), begun AS (
  SELECT lang, substr(lower(name), 1, n::INT) AS prefix, name, views
  FROM totals, range(1, 9) AS lengths(n) WHERE n <= length(lower(name))
)
SELECT lang, prefix, row_number() OVER (PARTITION BY lang, prefix ORDER BY views DESC, name)::INT AS rank, name, views
FROM begun QUALIFY rank <= 10
