WITH catalog AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY last_modified_time DESC) = 1
)
SELECT article_id,
       row_number() OVER (ORDER BY total_pageviews DESC, published_time DESC, article_id)::INTEGER AS rank,
       total_pageviews, published_time
FROM catalog
WHERE published_time > TIMESTAMP '2023-06-05 00:00:00' AND total_pageviews > 0
QUALIFY rank <= 20
