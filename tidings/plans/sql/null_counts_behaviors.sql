SELECT unnest(['impression_id', 'user_id', 'session_id', 'impression_time', 'article_id', 'article_ids_inview',
               'article_ids_clicked', 'read_time', 'scroll_percentage', 'device_type', 'is_subscriber']) AS column_name,
       unnest([count_if(impression_id IS NULL), count_if(user_id IS NULL), count_if(session_id IS NULL),
               count_if(impression_time IS NULL), count_if(article_id IS NULL), count_if(article_ids_inview IS NULL),
               count_if(article_ids_clicked IS NULL), count_if(read_time IS NULL OR isnan(read_time)),
               count_if(scroll_percentage IS NULL OR isnan(scroll_percentage)), count_if(device_type IS NULL),
               count_if(is_subscriber IS NULL)])::BIGINT AS nulls
FROM behaviors
