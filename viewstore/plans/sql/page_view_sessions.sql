WITH hourly AS (
  SELECT lang, name, strptime(year || month || day || substr(hour, 1, 2), '%Y%m%d%H') AS h, sum(views)::BIGINT AS views
  FROM page_counts GROUP BY ALL
), page_days AS (
  SELECT DISTINCT lang, name, h::DATE AS d FROM hourly
), medians AS (
  SELECT p.lang, p.name, p.d, median(coalesce(x.views, 0)) AS middle
  FROM page_days p JOIN (SELECT DISTINCT h FROM hourly) s ON s.h::DATE = p.d
  LEFT JOIN hourly x ON x.lang = p.lang AND x.name = p.name AND x.h = s.h GROUP BY ALL
), high AS (
  SELECT x.*, x.h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY x.lang, x.name ORDER BY x.h) AS run
  FROM hourly x JOIN medians m ON m.lang = x.lang AND m.name = x.name AND m.d = x.h::DATE WHERE x.views > m.middle
)
SELECT lang, name, min(h) AS start_hour, max(h) AS end_hour, count(*) AS hours, sum(views)::BIGINT AS views, max(views) AS peak_views
FROM high GROUP BY lang, name, run HAVING count(*) >= 2
