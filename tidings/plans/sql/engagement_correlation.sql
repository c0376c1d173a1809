WITH v AS (
  SELECT total_pageviews::DOUBLE AS total_pageviews, total_read_time, CASE WHEN total_pageviews = 0 THEN NULL ELSE total_read_time / total_pageviews END AS read_time_per_view FROM articles
),
long AS (
  SELECT unnest(['total_pageviews', 'total_read_time', 'read_time_per_view']) AS metric,
         unnest([total_pageviews, total_read_time, read_time_per_view]) AS value,
         row_number() OVER () AS rid
  FROM v
),
pairs AS (
  SELECT x.metric AS metric_x, y.metric AS metric_y, x.value AS a, y.value AS b
  FROM long x JOIN long y ON x.rid = y.rid
  WHERE x.value IS NOT NULL AND y.value IS NOT NULL
),
m AS (
  SELECT metric_x, metric_y, count(*) AS n, avg(a) AS ma, avg(b) AS mb FROM pairs GROUP BY ALL
),
s AS (
  SELECT p.metric_x, p.metric_y, sum((a - ma) * (b - mb)) AS sxy, sum((a - ma) * (a - ma)) AS sxx,
         sum((b - mb) * (b - mb)) AS syy
  FROM pairs p JOIN m USING (metric_x, metric_y) GROUP BY ALL
),
grid AS (
  SELECT x.metric AS metric_x, y.metric AS metric_y
  FROM (SELECT unnest(['total_pageviews', 'total_read_time', 'read_time_per_view']) AS metric) x,
       (SELECT unnest(['total_pageviews', 'total_read_time', 'read_time_per_view']) AS metric) y
)
SELECT g.metric_x, g.metric_y,
       CASE WHEN s.sxx > 0 AND s.syy > 0 THEN s.sxy / sqrt(s.sxx * s.syy) END AS correlation
FROM grid g LEFT JOIN s USING (metric_x, metric_y)
