SELECT article_id, count(*) AS rows, count(*) - 1 AS extra
FROM articles WHERE article_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
