WITH clicks AS (
    SELECT DISTINCT user_id, date_trunc('hour', impression_time) AS hour, unnest(article_ids_clicked) AS article_id
    FROM behaviors
),
windows AS (
    SELECT hour + to_hours(i) AS window_end, article_id, count(DISTINCT user_id) AS readers
    FROM clicks, range(1, 25) t(i)
    GROUP BY ALL
)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY readers DESC, article_id) AS INTEGER) AS rank, article_id, readers
FROM windows
QUALIFY rank <= 10
