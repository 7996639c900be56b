-- Exact distinct viewers per tumbling UTC hour.
SELECT make_timestamp((CAST(floor(epoch_s / 3600) AS BIGINT) * 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior WHERE trim(behavior) = 'pv' AND user_id IS NOT NULL GROUP BY 1
