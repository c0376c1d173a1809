WITH catalog AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY last_modified_time DESC) = 1
)
SELECT article_id, title, subtitle, body, category_str, article_type, premium,
       published_time, last_modified_time, total_pageviews, total_read_time
FROM catalog
