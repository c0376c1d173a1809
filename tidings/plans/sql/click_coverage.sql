WITH ids AS (SELECT DISTINCT unnest(article_ids_clicked) AS article_id FROM behaviors)
SELECT (SELECT count(*) FROM ids) AS clicked_articles, (SELECT count(*) FROM articles) AS article_rows,
       100.0 * (SELECT count(*) FROM ids) / nullif((SELECT count(*) FROM articles), 0) AS coverage_percent
