WITH imps AS (SELECT * FROM behaviors QUALIFY row_number() OVER (PARTITION BY impression_id) = 1)
SELECT impression_time::DATE AS impression_date, count(*) AS impressions, count(DISTINCT user_id) AS users,
       sum(coalesce(len(article_ids_clicked), 0))::BIGINT AS clicks
FROM imps GROUP BY 1
