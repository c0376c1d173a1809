WITH catalog AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY last_modified_time DESC) = 1
)
SELECT h.user_id, u.position::INTEGER AS position, u.article_id,
       CASE WHEN c.article_id IS NULL THEN 'Unknown Title' ELSE c.title END AS title
FROM history_valid h
CROSS JOIN LATERAL (SELECT unnest(h.article_id_fixed) AS article_id,
                           generate_subscripts(h.article_id_fixed, 1) AS position) u
LEFT JOIN catalog c ON c.article_id = u.article_id
