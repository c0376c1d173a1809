SELECT coalesce(len(article_ids_clicked), 0)::INTEGER AS clicks, count(*) AS impressions
FROM behaviors GROUP BY 1
