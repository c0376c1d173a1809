WITH imps AS (SELECT * FROM behaviors QUALIFY row_number() OVER (PARTITION BY impression_id) = 1),
c AS (SELECT user_id, impression_time, unnest(article_ids_clicked) AS article_id FROM imps)
SELECT article_id, count(*) AS clicks, count(DISTINCT user_id) AS users, min(impression_time) AS first_seen
FROM c WHERE article_id NOT IN (SELECT article_id FROM articles WHERE article_id IS NOT NULL)
GROUP BY 1
