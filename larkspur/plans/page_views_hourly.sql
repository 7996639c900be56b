-- Page views per tumbling UTC hour.
WITH views AS (SELECT DISTINCT seq, epoch_s FROM user_behavior WHERE trim(behavior) = 'pv')
SELECT make_timestamp((CAST(floor(epoch_s / 3600) AS BIGINT) * 3600 + 3600) * 1000000) AS window_end,
       count(*) AS pv
FROM views GROUP BY 1
