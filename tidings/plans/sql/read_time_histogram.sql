WITH v AS (
  SELECT least(greatest(CASE WHEN total_pageviews = 0 THEN NULL ELSE total_read_time / total_pageviews END, 0.0), 300.0) AS x FROM articles
  WHERE CASE WHEN total_pageviews = 0 THEN NULL ELSE total_read_time / total_pageviews END IS NOT NULL
),
span AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v
),
grid AS (
  SELECT b::INTEGER AS bin, lo + (hi - lo) * (b - 1)::DOUBLE / 50 AS bin_start, lo + (hi - lo) * b::DOUBLE / 50 AS bin_end
  FROM span, range(1, 51) t(b) WHERE lo IS NOT NULL
)
SELECT g.bin, g.bin_start, g.bin_end,
       count(v.x) AS articles
FROM grid g LEFT JOIN v ON v.x >= g.bin_start AND (v.x < g.bin_end OR (g.bin = 50 AND v.x <= g.bin_end))
GROUP BY ALL
