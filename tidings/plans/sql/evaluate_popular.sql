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
  WHERE published_time > TIMESTAMP '2023-05-09 00:00:00' AND total_pageviews > 0
  ORDER BY total_pageviews DESC, published_time DESC, article_id LIMIT 20
),
ranked AS (
  SELECT article_id,
         row_number() OVER (ORDER BY total_read_time / total_pageviews DESC NULLS LAST, article_id) AS rank
  FROM pool
),
shared AS (
  SELECT coalesce((SELECT list(article_id ORDER BY rank) FROM ranked WHERE rank <= 10), []::BIGINT[]) AS ids
),
recs AS (SELECT c.user_id, s.ids AS recommended_article_ids FROM cohort c, shared s),
pos AS (
  SELECT r.user_id, u.rank::INTEGER AS rank, u.article_id,
         CASE WHEN list_contains(coalesce(h.article_id_fixed, []), u.article_id) THEN 1 ELSE 0 END AS hit
  FROM recs r
  CROSS JOIN LATERAL (SELECT unnest(r.recommended_article_ids) AS article_id,
                             generate_subscripts(r.recommended_article_ids, 1) AS rank) u
  LEFT JOIN history_valid h ON h.user_id = r.user_id
),
per_user AS (
  SELECT r.user_id, len(r.recommended_article_ids) AS items,
         coalesce(sum(p.hit), 0)::BIGINT AS hits,
         coalesce(sum(p.hit / log2(p.rank + 1)), 0) AS dcg
  FROM recs r LEFT JOIN pos p ON p.user_id = r.user_id
  GROUP BY r.user_id, r.recommended_article_ids
),
scored AS (
  SELECT user_id, items, hits,
         CASE WHEN hits > 0 THEN dcg / (SELECT sum(1 / log2(j + 1)) FROM range(1, hits + 1) t(j)) ELSE 0 END AS ndcg
  FROM per_user
)
SELECT 'bas' AS method, count(*) AS users,
       coalesce(sum(hits) / nullif(sum(items), 0), 0)::DOUBLE AS precision,
       avg(CASE WHEN items >= 2 THEN ndcg END) AS ndcg
FROM scored
