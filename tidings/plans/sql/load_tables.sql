SELECT 'articles' AS "table", (SELECT count(*) FROM articles) AS rows_read,
       (SELECT count(DISTINCT article_id) FROM articles) AS rows_written
UNION ALL
SELECT 'behaviors', (SELECT count(*) FROM behaviors), (SELECT count(DISTINCT impression_id) FROM behaviors)
UNION ALL
SELECT 'history_train', (SELECT count(*) FROM history_train),
       (SELECT count(*) FROM history_train WHERE user_id IS NOT NULL
          AND len(impression_time_fixed) = len(article_id_fixed) AND len(scroll_percentage_fixed) = len(article_id_fixed)
          AND len(read_time_fixed) = len(article_id_fixed))
UNION ALL
SELECT 'history_valid', (SELECT count(*) FROM history_valid),
       (SELECT count(*) FROM history_valid WHERE user_id IS NOT NULL
          AND len(impression_time_fixed) = len(article_id_fixed) AND len(scroll_percentage_fixed) = len(article_id_fixed)
          AND len(read_time_fixed) = len(article_id_fixed))
