WITH catalog AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY last_modified_time DESC) = 1
)
SELECT article_id, published_time, total_pageviews FROM catalog
WHERE published_time > TIMESTAMP '2023-05-24 00:00:00'
