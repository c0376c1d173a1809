WITH c AS (SELECT user_id, unnest(article_ids_clicked) AS article_id FROM behaviors)
SELECT article_id, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM c WHERE article_id NOT IN (SELECT article_id FROM articles WHERE article_id IS NOT NULL)
GROUP BY 1
