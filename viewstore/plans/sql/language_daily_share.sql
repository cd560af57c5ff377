WITH sums AS (
  SELECT year, month, day, lang, CAST(sum(views) AS BIGINT) AS views FROM page_counts GROUP BY year, month, day, lang)
SELECT year, month, day, lang, views,
       CASE WHEN sum(views) OVER (PARTITION BY year, month, day) > 0
            THEN CAST(views AS DOUBLE) / sum(views) OVER (PARTITION BY year, month, day) END AS share
FROM sums
