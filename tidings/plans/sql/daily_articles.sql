SELECT published_time::DATE AS published_date, count(*) AS articles
FROM articles WHERE published_time IS NOT NULL GROUP BY 1
