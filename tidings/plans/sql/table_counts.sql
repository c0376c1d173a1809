SELECT (SELECT count(*) FROM articles) AS article_rows,
       (SELECT count(DISTINCT article_id) FROM articles) AS distinct_article_ids,
       (SELECT count(*) FROM behaviors) AS behavior_rows
