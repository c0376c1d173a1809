WITH cohort AS (
  SELECT DISTINCT user_id FROM history_valid
  WHERE user_id IN (SELECT user_id FROM behaviors)
)
SELECT user_id FROM cohort
