SELECT lang, name, count(DISTINCT (year, month, day, hour)) AS hours,
       min(year || month || day || hour) AS first_hour, max(year || month || day || hour) AS last_hour
FROM page_counts GROUP BY lang, name
