WITH catalog AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY last_modified_time DESC) = 1
),
corpus AS (SELECT * FROM catalog),
txt AS (
  SELECT article_id,
         lower(regexp_replace(coalesce(title, '') || ' ' || coalesce(subtitle, '') || ' ' || coalesce(body, '') || ' '
                              || coalesce(category_str, '') || ' ', '[.,!?-]', '', 'g')) AS text
  FROM corpus
),
pieces AS (
  SELECT t.article_id, u.term, u.pos
  FROM txt t
  CROSS JOIN LATERAL (SELECT unnest(regexp_extract_all(t.text, '[\p{L}\p{N}_]{2,}')) AS term,
                             generate_subscripts(regexp_extract_all(t.text, '[\p{L}\p{N}_]{2,}'), 1) AS pos) u
),
terms AS (SELECT article_id, term, pos FROM pieces WHERE term NOT IN (SELECT word FROM stop_words)),
vocab AS (SELECT term FROM terms GROUP BY term ORDER BY count(*) DESC, term LIMIT 1000),
counts AS (
  SELECT article_id, term, count(*) AS count FROM terms WHERE term IN (SELECT term FROM vocab) GROUP BY ALL
),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
raw AS (
  SELECT c.article_id, c.term, c.count * (ln((1 + n.n)::DOUBLE / (1 + d.df)) + 1) AS w
  FROM counts c JOIN dfs d USING (term), (SELECT count(*) AS n FROM corpus) n
),
vec AS (SELECT article_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY article_id)) AS weight FROM raw),
targets AS (SELECT DISTINCT user_id FROM history_train),
reads AS (
  SELECT h.user_id, u.article_id
  FROM history_train h
  CROSS JOIN LATERAL (SELECT unnest(h.article_id_fixed) AS article_id) u
  WHERE h.user_id IN (SELECT user_id FROM targets) AND u.article_id IN (SELECT article_id FROM corpus)
),
nreads AS (SELECT user_id, count(*) AS nr FROM reads GROUP BY 1),
prof AS (
  SELECT r.user_id, v.term, sum(v.weight) / any_value(n.nr) AS weight
  FROM reads r JOIN vec v USING (article_id) JOIN nreads n USING (user_id) GROUP BY 1, 2
),
dots AS (SELECT p.user_id, v.article_id, sum(p.weight * v.weight) AS s FROM prof p JOIN vec v USING (term) GROUP BY 1, 2),
cand AS (
  SELECT u.user_id, c.article_id, coalesce(d.s, 0) AS score
  FROM nreads u CROSS JOIN (SELECT article_id FROM corpus) c
  LEFT JOIN dots d ON d.user_id = u.user_id AND d.article_id = c.article_id
  WHERE NOT EXISTS (SELECT 1 FROM reads r WHERE r.user_id = u.user_id AND r.article_id = c.article_id)
),
top AS (
  SELECT user_id, article_id, score,
         row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, article_id) AS rank
  FROM cand QUALIFY rank <= 10
),
recs AS (SELECT user_id, list(article_id ORDER BY rank) AS recommended_article_ids FROM top GROUP BY 1)
SELECT user_id, term, weight FROM prof WHERE weight <> 0
