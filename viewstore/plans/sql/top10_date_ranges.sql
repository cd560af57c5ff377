WITH daily AS (
  SELECT make_date(year::INT, month::INT, day::INT) AS day, lang, name, sum(views) AS views
  FROM page_counts GROUP BY ALL
),
days AS (SELECT DISTINCT day FROM daily),
ranges AS (SELECT a.day AS first_day, b.day AS last_day FROM days a JOIN days b ON a.day <= b.day),
totals AS (
  SELECT first_day, last_day, lang, name, sum(views)::BIGINT AS views
  FROM ranges JOIN daily ON day BETWEEN first_day AND last_day GROUP BY ALL
)
SELECT first_day, last_day, lang, rank::INT AS rank, name, views
FROM (SELECT *, row_number() OVER (PARTITION BY first_day, last_day, lang ORDER BY views DESC, name) AS rank FROM totals) ranked
WHERE rank <= 10
