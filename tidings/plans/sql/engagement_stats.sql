WITH v AS (
  SELECT total_pageviews::DOUBLE AS total_pageviews, total_read_time, CASE WHEN total_pageviews = 0 THEN NULL ELSE total_read_time / total_pageviews END AS read_time_per_view FROM articles
),
long AS (
  SELECT 'total_pageviews' AS metric, total_pageviews AS value FROM v
  UNION ALL SELECT 'total_read_time', total_read_time FROM v
  UNION ALL SELECT 'read_time_per_view', read_time_per_view FROM v
)
SELECT metric, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY metric
