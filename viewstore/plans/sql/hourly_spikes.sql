WITH n AS (SELECT count(*) AS hours FROM (SELECT DISTINCT year, month, day, hour FROM page_counts) h),
hourly AS (SELECT lang, name, year, month, day, hour, CAST(sum(views) AS BIGINT) AS views
           FROM page_counts GROUP BY lang, name, year, month, day, hour),
avgs AS (SELECT lang, name, CAST(sum(views) AS DOUBLE) / (SELECT hours FROM n) AS avg_views
         FROM page_counts GROUP BY lang, name)
SELECT h.lang, h.name, year, month, day, hour, views, avg_views, views / avg_views AS ratio
FROM hourly h JOIN avgs a ON h.lang = a.lang AND h.name = a.name
WHERE avg_views > 0 AND views >= 1000 AND views >= 10 * avg_views
