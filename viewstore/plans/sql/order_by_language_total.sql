WITH ranked AS (
  SELECT lang, name, views, row_number() OVER (PARTITION BY lang ORDER BY views DESC, name) AS rnk
  FROM (SELECT lang, name, CAST(sum(views) AS BIGINT) AS views FROM page_counts GROUP BY lang, name) totals
),
report AS (SELECT lang, name, views FROM ranked WHERE rnk <= 10),
with_total AS (SELECT *, CAST(sum(views) OVER (PARTITION BY lang) AS BIGINT) AS lang_total FROM report)
SELECT lang, name, views, lang_total,
       CAST(row_number() OVER (ORDER BY lang_total DESC, lang, views DESC, name) AS BIGINT) AS pos
FROM with_total
