-- Adjacent failures from one client address less than 2 s apart.
WITH ev AS (
  SELECT DISTINCT seq, user_id, ip, epoch_s, event_type FROM login_events WHERE ip IS NOT NULL
), nx AS (
  SELECT *, lead(seq) OVER w AS nseq, lead(epoch_s) OVER w AS nts, lead(event_type) OVER w AS ntype,
         lead(user_id) OVER w AS nuser
  FROM ev WINDOW w AS (PARTITION BY ip ORDER BY epoch_s, seq)
)
SELECT ip, seq AS first_seq, user_id AS first_user_id, nseq AS last_seq, nuser AS last_user_id,
       make_timestamp(epoch_s * 1000000) AS first_fail_ts, make_timestamp(nts * 1000000) AS last_fail_ts
FROM nx WHERE event_type = 'fail' AND ntype = 'fail' AND nts - epoch_s < 2
