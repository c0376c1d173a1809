SELECT published_time::DATE AS published_date, coalesce(sum(total_pageviews), 0)::BIGINT AS pageviews
FROM articles WHERE published_time IS NOT NULL GROUP BY 1
