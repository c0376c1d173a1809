SELECT h.user_id, u.position::INTEGER AS position, u.article_id, u.read_at, u.scroll_percentage, u.read_time
FROM history_train h
CROSS JOIN LATERAL (SELECT unnest(h.article_id_fixed) AS article_id,
                           unnest(h.impression_time_fixed) AS read_at,
                           unnest(h.scroll_percentage_fixed) AS scroll_percentage,
                           unnest(h.read_time_fixed) AS read_time,
                           generate_subscripts(h.article_id_fixed, 1) AS position) u
