-- Events and distinct users per trimmed behaviour and tumbling UTC hour.
WITH rows AS (SELECT DISTINCT seq, user_id, epoch_s, trim(behavior) AS behavior FROM user_behavior)
SELECT make_timestamp((CAST(floor(epoch_s / 3600) AS BIGINT) * 3600 + 3600) * 1000000) AS window_end,
       behavior, count(*) AS events, count(DISTINCT user_id) AS users
FROM rows GROUP BY 1, 2
