SELECT category_str AS category, count(*) AS articles
FROM articles WHERE category_str IS NOT NULL GROUP BY 1
