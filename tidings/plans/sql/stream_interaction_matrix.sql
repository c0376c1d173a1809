WITH imps AS (SELECT * FROM behaviors QUALIFY row_number() OVER (PARTITION BY impression_id) = 1),
c AS (SELECT user_id, impression_time, unnest(list_distinct(article_ids_clicked)) AS article_id FROM imps)
SELECT user_id, article_id, min(impression_time) AS first_clicked, count(*) AS impressions
FROM c GROUP BY 1, 2
