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
lists AS (SELECT user_id, list(article_id ORDER BY rank) AS ids FROM top GROUP BY 1)
SELECT user_id, neighbor_id, similarity FROM hoods
