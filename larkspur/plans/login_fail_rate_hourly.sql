-- Attempts, failures and failing accounts per tumbling UTC hour.
WITH ev AS (SELECT DISTINCT seq, user_id, epoch_s, event_type FROM login_events)
SELECT make_timestamp((CAST(floor(epoch_s / 3600) AS BIGINT) * 3600 + 3600) * 1000000) AS window_end,
       count(*) AS attempts, count(*) FILTER (WHERE event_type = 'fail') AS fails,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'fail') AS failing_users
FROM ev GROUP BY 1
