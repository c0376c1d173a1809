SELECT b.impression_id, b.user_id, b.impression_time, u.article_id, u.position::INTEGER AS position
FROM behaviors b
CROSS JOIN LATERAL (SELECT unnest(b.article_ids_clicked) AS article_id,
                           generate_subscripts(b.article_ids_clicked, 1) AS position) u
