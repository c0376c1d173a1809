SELECT unnest(['impression_id', 'user_id', 'session_id', 'article_id', 'read_time', 'scroll_percentage', 'device_type']) AS column_name,
       unnest([count_if(impression_id = 0), count_if(user_id = 0), count_if(session_id = 0), count_if(article_id = 0),
               count_if(read_time = 0), count_if(scroll_percentage = 0), count_if(device_type = 0)])::BIGINT AS zeros
FROM behaviors
