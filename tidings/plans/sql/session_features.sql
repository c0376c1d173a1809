WITH log AS (
  SELECT DISTINCT ON (impression_id) * FROM (SELECT * FROM behaviors UNION ALL SELECT * FROM behaviors_valid)
)
SELECT user_id, session_id, min(impression_time) AS started, max(impression_time) AS ended, count(*) AS impressions,
  sum(coalesce(len(article_ids_clicked), 0))::BIGINT AS clicks,
  len(list_distinct(coalesce(flatten(list(article_ids_clicked) FILTER (article_ids_clicked IS NOT NULL)), [])))::BIGINT AS articles,
  sum(read_time) FILTER (NOT isnan(read_time)) AS total_read_time,
  avg(read_time) FILTER (NOT isnan(read_time)) AS mean_read_time,
  avg(scroll_percentage) FILTER (NOT isnan(scroll_percentage)) AS mean_scroll,
  max(scroll_percentage) FILTER (NOT isnan(scroll_percentage)) AS max_scroll
FROM log GROUP BY user_id, session_id
