-- Adjacent failures of one user less than 2 s apart.
WITH ev AS (
  SELECT DISTINCT seq, user_id, epoch_s, event_type FROM login_events WHERE user_id IS NOT NULL
), nx AS (
  SELECT *, lead(seq) OVER w AS nseq, lead(epoch_s) OVER w AS nts, lead(event_type) OVER w AS ntype
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT user_id, seq AS first_seq, make_timestamp(epoch_s * 1000000) AS first_fail_ts,
       nseq AS last_seq, make_timestamp(nts * 1000000) AS last_fail_ts, 'fail!!' AS msg
FROM nx WHERE event_type = 'fail' AND ntype = 'fail' AND nts - epoch_s < 2
