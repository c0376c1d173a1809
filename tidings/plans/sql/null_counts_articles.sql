SELECT unnest(['article_id', 'title', 'subtitle', 'body', 'category_str', 'article_type', 'premium',
               'published_time', 'last_modified_time', 'total_pageviews', 'total_read_time']) AS column_name,
       unnest([count_if(article_id IS NULL), count_if(title IS NULL), count_if(subtitle IS NULL),
               count_if(body IS NULL), count_if(category_str IS NULL), count_if(article_type IS NULL),
               count_if(premium IS NULL), count_if(published_time IS NULL), count_if(last_modified_time IS NULL),
               count_if(total_pageviews IS NULL), count_if(total_read_time IS NULL OR isnan(total_read_time))])::BIGINT AS nulls
FROM articles
