SELECT count(*) AS articles, min(published_time::DATE) AS first_published, max(published_time::DATE) AS last_published
FROM articles
