SELECT DISTINCT user_id, unnest(article_ids_clicked) AS article_id, 1.0::DOUBLE AS clicked
FROM behaviors
