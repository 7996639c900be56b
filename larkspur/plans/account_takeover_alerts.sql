-- Successes from a new address after two or more failures within 60 s.
WITH ev AS (SELECT DISTINCT seq, user_id, ip, event_type, epoch_s FROM login_events WHERE user_id IS NOT NULL
), ok AS (SELECT * FROM ev WHERE event_type = 'success'
), alerts AS (
  SELECT s.seq, s.user_id, s.ip, s.epoch_s, count(*) AS fails
  FROM ok s JOIN ev f ON f.user_id = s.user_id AND f.event_type = 'fail'
   AND (f.epoch_s, f.seq) < (s.epoch_s, s.seq) AND s.epoch_s - f.epoch_s <= 60
  WHERE s.ip IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
)
SELECT a.seq, a.user_id, a.ip, make_timestamp(a.epoch_s * 1000000) AS success_ts, a.fails,
       count(DISTINCT e.ip) AS known_addresses
FROM alerts a LEFT JOIN ok e ON e.user_id = a.user_id AND (e.epoch_s, e.seq) < (a.epoch_s, a.seq)
GROUP BY a.seq, a.user_id, a.ip, a.epoch_s, a.fails
HAVING count(*) FILTER (e.ip = a.ip) = 0
