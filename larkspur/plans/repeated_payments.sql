-- Payments of an order after its first payment.
WITH pays AS (
  SELECT DISTINCT seq, order_id, tx_id, epoch_s FROM order_events WHERE event_type = 'pay'
), ranked AS (
  SELECT *, first_value(seq) OVER w AS first_seq, first_value(epoch_s) OVER w AS first_ts,
         row_number() OVER w AS rn
  FROM pays WINDOW w AS (PARTITION BY order_id ORDER BY epoch_s, seq)
)
SELECT order_id, seq AS pay_seq, make_timestamp(epoch_s * 1000000) AS pay_ts, tx_id,
       first_seq AS first_pay_seq, epoch_s - first_ts AS gap_s
FROM ranked WHERE rn > 1
