-- Every creation labelled paid or timeout, with its matched payment.
WITH ev AS (
  SELECT DISTINCT seq, order_id, event_type, tx_id, epoch_s FROM order_events
  WHERE event_type IN ('create', 'pay')
), creates AS (SELECT order_id, seq, epoch_s FROM ev WHERE event_type = 'create'
), pays AS (SELECT order_id, seq, epoch_s FROM ev WHERE event_type = 'pay'
), pairs AS (
  SELECT c.seq AS cseq, p.seq AS pseq, p.epoch_s AS pts,
         row_number() OVER (PARTITION BY c.seq ORDER BY p.epoch_s, p.seq) AS rn
  FROM creates c JOIN pays p ON p.order_id = c.order_id
   AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq))
), m AS (
  SELECT c.order_id, c.seq AS create_seq, c.epoch_s AS cts, pr.pseq, pr.pts,
         CASE WHEN pr.pts - c.epoch_s < 900 THEN 'paid' ELSE 'timeout' END AS status
  FROM creates c LEFT JOIN pairs pr ON pr.cseq = c.seq AND pr.rn = 1
)
SELECT order_id, create_seq, make_timestamp(cts * 1000000) AS create_ts,
       make_timestamp(pts * 1000000) AS pay_ts, pts - cts AS latency_s, status
FROM m
