WITH c AS (SELECT user_id, coalesce(len(article_ids_clicked), 0) AS clicks FROM behaviors)
SELECT count(DISTINCT user_id) AS users, count(*) AS impressions, avg(clicks) AS mean_clicks,
       quantile_cont(clicks, 0.5)::DOUBLE AS median_clicks, max(clicks)::BIGINT AS max_clicks,
       sum(clicks)::BIGINT AS total_clicks, sum(clicks) / count(DISTINCT user_id) AS clicks_per_user
FROM c
