SELECT substr(first_day, 1, 4) AS year, substr(first_day, 5, 2) AS month, substr(first_day, 7, 2) AS day,
       lang, count(*) AS new_pages
FROM (SELECT lang, name, min(year || month || day) AS first_day FROM page_counts GROUP BY lang, name) f
GROUP BY first_day, lang
