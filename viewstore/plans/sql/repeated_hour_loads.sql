SELECT year, month, day, hour, CAST(min(n) AS INTEGER) AS copies, count(*) AS rows
FROM (SELECT lang, name, views, bytes, year, month, day, hour, count(*) AS n
      FROM page_counts GROUP BY lang, name, views, bytes, year, month, day, hour) c
GROUP BY year, month, day, hour HAVING min(n) >= 2
