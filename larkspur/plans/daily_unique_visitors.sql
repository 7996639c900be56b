-- Page views and exact distinct viewers per UTC day.
WITH views AS (SELECT DISTINCT seq, user_id, epoch_s FROM user_behavior WHERE trim(behavior) = 'pv')
SELECT DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS day,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM views GROUP BY 1
