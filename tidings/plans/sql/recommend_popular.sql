WITH catalog AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY last_modified_time DESC) = 1
),
cohort AS (
  SELECT DISTINCT user_id FROM history_valid
  WHERE user_id IN (SELECT user_id FROM behaviors)
),
pool AS (
  SELECT article_id, total_pageviews, total_read_time FROM catalog
  WHERE published_time > TIMESTAMP '2023-06-05 00:00:00' AND total_pageviews > 0
  ORDER BY total_pageviews DESC, published_time DESC, article_id LIMIT 20
),
ranked AS (
  SELECT article_id,
         row_number() OVER (ORDER BY total_read_time / total_pageviews DESC NULLS LAST, article_id) AS rank
  FROM pool
),
shared AS (
  SELECT coalesce((SELECT list(article_id ORDER BY rank) FROM ranked WHERE rank <= 10), []::BIGINT[]) AS ids
)
SELECT c.user_id, s.ids AS recommended_article_ids FROM cohort c, shared s
