SELECT year, month, day, lang, bytes, views,
       CASE WHEN views > 0 THEN CAST(bytes AS DOUBLE) / views END AS bytes_per_view
FROM (SELECT year, month, day, lang, CAST(sum(bytes) AS BIGINT) AS bytes, CAST(sum(views) AS BIGINT) AS views
      FROM page_counts WHERE bytes IS NOT NULL GROUP BY year, month, day, lang) t
