SELECT unnest(['article_id', 'total_pageviews', 'total_read_time']) AS column_name,
       unnest([count_if(article_id = 0), count_if(total_pageviews = 0), count_if(total_read_time = 0)])::BIGINT AS zeros
FROM articles
