WITH once AS (SELECT DISTINCT ON (impression_id) * FROM behaviors_valid),
reads AS (
  SELECT user_id, unnest(impression_time_fixed) AS t, unnest(article_id_fixed) AS a,
         unnest(read_time_fixed) AS r, unnest(scroll_percentage_fixed) AS s
  FROM history_train
  UNION ALL
  SELECT user_id, impression_time, unnest(list_distinct(article_ids_clicked)), read_time, scroll_percentage FROM once
)
SELECT user_id,
       list(t ORDER BY t, a, r NULLS FIRST, s NULLS FIRST) AS impression_time_fixed,
       list(s ORDER BY t, a, r NULLS FIRST, s NULLS FIRST) AS scroll_percentage_fixed,
       list(a ORDER BY t, a, r NULLS FIRST, s NULLS FIRST) AS article_id_fixed,
       list(r ORDER BY t, a, r NULLS FIRST, s NULLS FIRST) AS read_time_fixed
FROM reads GROUP BY user_id
