-- Payments with no creation of the same order before them.
WITH ev AS (
  SELECT DISTINCT seq, order_id, event_type, tx_id, epoch_s FROM order_events
  WHERE event_type IN ('create', 'pay')
)
SELECT p.order_id, p.seq AS pay_seq, make_timestamp(p.epoch_s * 1000000) AS pay_ts, p.tx_id
FROM ev p
WHERE p.event_type = 'pay' AND NOT EXISTS (
  SELECT 1 FROM ev c WHERE c.event_type = 'create' AND c.order_id = p.order_id
    AND (c.epoch_s < p.epoch_s OR (c.epoch_s = p.epoch_s AND c.seq < p.seq)))
