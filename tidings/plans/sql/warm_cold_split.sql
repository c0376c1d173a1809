SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM behaviors) AS warm
FROM history_valid
