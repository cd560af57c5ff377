WITH sums AS (
  SELECT year, month, day, lang, name, hour[1:2]::INT AS clock, sum(views)::BIGINT AS views FROM page_counts GROUP BY ALL
)
SELECT year, month, day, lang, name, sum(views)::BIGINT AS views,
       string_agg(chr(65 + clock) || views::VARCHAR, '' ORDER BY clock) AS hours
FROM sums GROUP BY year, month, day, lang, name
