WITH catalog AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY last_modified_time DESC) = 1
)
SELECT article_id, total_pageviews, total_read_time,
       CASE WHEN total_pageviews = 0 THEN NULL ELSE total_read_time / total_pageviews END AS read_time_per_view
FROM catalog
