WITH c AS (SELECT impression_id, user_id, coalesce(len(article_ids_clicked), 0)::INTEGER AS clicks FROM behaviors)
SELECT impression_id, user_id, clicks FROM c
WHERE clicks > (SELECT avg(clicks) + 2 * stddev_samp(clicks) FROM c)
