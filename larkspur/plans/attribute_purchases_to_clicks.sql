-- Each purchase with the last click on a channel in the 24 hours before it.
WITH ev AS (SELECT DISTINCT seq, user_id, behavior, channel, epoch_ms FROM app_marketing
), clicks AS (SELECT * FROM ev WHERE behavior = 'CLICK' AND channel IS NOT NULL
), pairs AS (
  SELECT p.seq, c.seq AS click_seq, c.channel,
         row_number() OVER (PARTITION BY p.seq ORDER BY c.epoch_ms DESC, c.seq DESC) AS rn
  FROM ev p JOIN clicks c ON c.user_id = p.user_id AND (c.epoch_ms, c.seq) < (p.epoch_ms, p.seq)
   AND p.epoch_ms - c.epoch_ms <= 86400000
  WHERE p.behavior = 'PURCHASE'
)
SELECT p.seq, p.user_id, make_timestamp(p.epoch_ms * 1000) AS purchase_ts, x.click_seq, x.channel
FROM ev p LEFT JOIN pairs x ON x.seq = p.seq AND x.rn = 1 WHERE p.behavior = 'PURCHASE'
