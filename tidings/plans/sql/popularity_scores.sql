WITH catalog AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY last_modified_time DESC) = 1
),
pool AS (
  SELECT article_id, title, total_read_time / total_pageviews AS ratio FROM catalog
  WHERE published_time > TIMESTAMP '2023-06-06 00:00:00' AND total_pageviews > 0
  ORDER BY total_pageviews DESC, published_time DESC, article_id LIMIT 20
)
SELECT article_id, title,
       CASE WHEN max(ratio) OVER () = 0 THEN NULL ELSE ratio / max(ratio) OVER () END AS score
FROM pool
