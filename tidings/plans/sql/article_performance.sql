WITH catalog AS (
  SELECT article_id, arg_max(struct_pack(title, category_str), last_modified_time) AS v FROM articles GROUP BY article_id
), log AS (
  SELECT DISTINCT ON (impression_id) * FROM behaviors
), views AS (
  SELECT user_id, read_time, scroll_percentage, coalesce(article_ids_clicked, []) AS clicked,
    unnest(list_distinct(list_concat(coalesce(article_ids_inview, []), coalesce(article_ids_clicked, [])))) AS article_id
  FROM log
), marked AS (SELECT *, list_contains(clicked, article_id) AS hit FROM views)
SELECT c.article_id, any_value(c.v.title) AS title, any_value(c.v.category_str) AS category_str,
  count(m.article_id) AS shown, count(*) FILTER (m.hit) AS clicks,
  count(*) FILTER (m.hit) / nullif(count(m.article_id), 0) AS click_rate,
  count(DISTINCT m.user_id) FILTER (m.hit) AS readers,
  avg(m.read_time) FILTER (m.hit AND NOT isnan(m.read_time)) AS mean_read_time,
  avg(m.scroll_percentage) FILTER (m.hit AND NOT isnan(m.scroll_percentage)) AS mean_scroll
FROM catalog c LEFT JOIN marked m ON c.article_id = m.article_id GROUP BY c.article_id
