-- Page views and distinct viewers per category and tumbling UTC hour.
WITH views AS (
  SELECT DISTINCT seq, category_id, user_id, epoch_s FROM user_behavior
  WHERE trim(behavior) = 'pv' AND category_id IS NOT NULL
)
SELECT make_timestamp((CAST(floor(epoch_s / 3600) AS BIGINT) * 3600 + 3600) * 1000000) AS window_end,
       category_id, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM views GROUP BY 1, 2
