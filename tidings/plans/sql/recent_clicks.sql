WITH catalog AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY last_modified_time DESC) = 1
),
cohort AS (
  SELECT DISTINCT user_id FROM history_valid
  WHERE user_id IN (SELECT user_id FROM behaviors)
),
clicks AS (SELECT user_id, unnest(article_ids_clicked) AS article_id FROM behaviors)
SELECT user_id, article_id, count(*) AS clicks
FROM clicks
WHERE user_id IN (SELECT user_id FROM cohort)
  AND article_id IN (SELECT article_id FROM catalog WHERE published_time > TIMESTAMP '2023-05-09 00:00:00')
GROUP BY user_id, article_id
