SELECT title, count(*) AS rows FROM articles WHERE title IS NOT NULL GROUP BY 1 HAVING count(*) > 1
