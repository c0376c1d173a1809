WITH versions AS (SELECT DISTINCT article_id, last_modified_time, title FROM articles),
marked AS (
  SELECT *, lag(title) OVER (PARTITION BY article_id ORDER BY last_modified_time) AS earlier FROM versions
),
live AS (
  SELECT article_id, title, last_modified_time AS live_from,
         CAST(row_number() OVER w AS INTEGER) AS headline,
         lead(last_modified_time) OVER w AS live_until
  FROM marked WHERE earlier IS DISTINCT FROM title
  WINDOW w AS (PARTITION BY article_id ORDER BY last_modified_time)
),
edited AS (SELECT * FROM live WHERE article_id IN (SELECT article_id FROM live WHERE headline = 2)),
log AS (
  SELECT DISTINCT ON (impression_id) impression_id, impression_time, article_ids_inview AS seen,
         coalesce(article_ids_clicked, []) AS clicked
  FROM (SELECT * FROM behaviors UNION ALL SELECT * FROM behaviors_valid)
),
listed AS (
  SELECT impression_id, impression_time, clicked, unnest(list_distinct(list_concat(seen, clicked))) AS article_id FROM log
)
SELECT e.article_id, e.headline, e.title, e.live_from, e.live_until, count(l.impression_id) AS shown,
       count(l.impression_id) FILTER (list_contains(l.clicked, e.article_id)) AS clicks,
       clicks / nullif(shown, 0) AS click_rate
FROM edited e LEFT JOIN listed l
  ON l.article_id = e.article_id
 AND (l.impression_time >= e.live_from OR e.headline = 1)
 AND (l.impression_time < e.live_until OR e.live_until IS NULL)
GROUP BY ALL
