-- Per client address and UTC hour of the first failure: adjacent failures of one user less than
-- 2 s apart, and the distinct users they belong to.
WITH ev AS (
  SELECT DISTINCT seq, user_id, ip, epoch_s, event_type FROM login_events WHERE user_id IS NOT NULL
), nx AS (
  SELECT *, lead(epoch_s) OVER w AS nts, lead(event_type) OVER w AS ntype
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT make_timestamp((CAST(floor(epoch_s / 3600) AS BIGINT) * 3600 + 3600) * 1000000) AS window_end,
       ip, count(*) AS pairs, count(DISTINCT user_id) AS users
FROM nx WHERE event_type = 'fail' AND ntype = 'fail' AND nts - epoch_s < 2 AND ip IS NOT NULL
GROUP BY 1, 2
