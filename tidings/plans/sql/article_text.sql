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
vec AS (SELECT article_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY article_id)) AS weight FROM raw)
SELECT article_id, text FROM txt
