-- Pages are compared at every cut of the time line, hour by hour.
WITH sums AS (
  SELECT lang, name, year || month || day || hour[1:2] AS clock, sum(views) AS views FROM page_counts GROUP BY ALL
),
hours AS (SELECT clock, row_number() OVER (ORDER BY clock) - 1 AS hour_no, count(*) OVER () AS n FROM (SELECT DISTINCT clock FROM sums) c),
series AS (
  SELECT p.lang, p.name, h.hour_no, h.n, coalesce(s.views, 0) AS views
  FROM (SELECT DISTINCT lang, name FROM sums) p CROSS JOIN hours h
  LEFT JOIN sums s ON s.lang = p.lang AND s.name = p.name AND s.clock = h.clock
),
adds AS (
  SELECT *, rank() OVER (PARTITION BY lang, name ORDER BY views DESC) - rank() OVER (PARTITION BY lang, name ORDER BY views) AS more
  FROM series
),
cuts AS (
  SELECT lang, name, n, hour_no + 1 AS cut, sum(more) OVER w AS strength, sum(views) OVER w AS views_before,
         sum(views) OVER (PARTITION BY lang, name) AS total
  FROM adds WINDOW w AS (PARTITION BY lang, name ORDER BY hour_no)
),
best AS (
  SELECT * FROM cuts WHERE cut < n AND strength <> 0
  QUALIFY row_number() OVER (PARTITION BY lang, name ORDER BY abs(strength) DESC, cut) = 1
)
SELECT lang, name, strptime(clock, '%Y%m%d%H') AS shift_hour, strength::BIGINT AS strength,
       least(1, 2 * exp(-6.0 * strength::DOUBLE ^ 2 / (b.n::DOUBLE ^ 3 + b.n::DOUBLE ^ 2))) AS p_value,
       views_before / cut AS avg_before, (total - views_before) / (b.n - cut) AS avg_after
FROM best b JOIN hours h ON h.hour_no = b.cut
