WITH catalog AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY last_modified_time DESC) = 1
),
cohort AS (
  SELECT DISTINCT user_id FROM history_valid
  WHERE user_id IN (SELECT user_id FROM behaviors)
),
read AS (
  SELECT DISTINCT unnest(article_id_fixed) AS article_id FROM history_train
  WHERE user_id IN (SELECT user_id FROM cohort)
)
SELECT article_id,
       coalesce(published_time > TIMESTAMP '2023-05-24 00:00:00', false) AS in_window,
       article_id IN (SELECT article_id FROM read) AS read_by_target
FROM catalog
WHERE coalesce(published_time > TIMESTAMP '2023-05-24 00:00:00', false)
   OR article_id IN (SELECT article_id FROM read)
