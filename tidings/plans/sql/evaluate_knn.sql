WITH inter AS (SELECT DISTINCT user_id, unnest(article_ids_clicked) AS article_id FROM behaviors),
deg AS (SELECT user_id, count(*) AS n FROM inter GROUP BY 1),
shared AS (
  SELECT a.user_id AS u, b.user_id AS v, count(*) AS c
  FROM inter a JOIN inter b ON a.article_id = b.article_id AND a.user_id <> b.user_id
  GROUP BY 1, 2
),
sim AS (
  SELECT u, v, sqrt((c * c)::DOUBLE / (du.n * dv.n)::DOUBLE) AS similarity
  FROM shared JOIN deg du ON du.user_id = u JOIN deg dv ON dv.user_id = v
),
hoods AS (
  SELECT u AS user_id, v AS neighbor_id, similarity,
         row_number() OVER (PARTITION BY u ORDER BY round(similarity, 9) DESC, v) AS rank
  FROM sim WHERE similarity > 0.2
  QUALIFY rank <= 10
),
scores AS (
  SELECT h.user_id, i.article_id, avg(h.similarity) AS score, count(*) AS neighbors
  FROM hoods h JOIN inter i ON i.user_id = h.neighbor_id
  GROUP BY 1, 2
),
top AS (
  SELECT user_id, article_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, article_id) AS rank
  FROM scores QUALIFY rank <= 10
),
lists AS (SELECT user_id, list(article_id ORDER BY rank) AS ids FROM top GROUP BY 1),
cohort AS (SELECT DISTINCT user_id FROM history_valid WHERE user_id IN (SELECT user_id FROM behaviors)),
recs AS (
  SELECT c.user_id, coalesce(l.ids, []::BIGINT[]) AS recommended_article_ids
  FROM cohort c LEFT JOIN lists l USING (user_id)
),
pos AS (
  SELECT r.user_id, u.rank, u.article_id,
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
SELECT 'knn' AS method, count(*) AS users,
       coalesce(sum(hits) / nullif(sum(items), 0), 0)::DOUBLE AS precision,
       avg(CASE WHEN items >= 2 THEN ndcg END) AS ndcg
FROM scored
