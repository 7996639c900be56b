-- Per UTC day and category of a cart add: cart adds, those followed by a purchase of the same
-- item by the same visitor less than a day later (in time, then arrival order), and their share.
WITH ev AS (
  SELECT DISTINCT seq, user_id, item_id, category_id, trim(behavior) AS b, epoch_s
  FROM user_behavior WHERE user_id IS NOT NULL AND trim(behavior) IN ('cart', 'buy')
), carts AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM ev p
    WHERE p.b = 'buy' AND p.user_id = c.user_id AND p.item_id = c.item_id
      AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq))
      AND p.epoch_s - c.epoch_s < 86400) AS bought
  FROM ev c WHERE c.b = 'cart')
SELECT DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS day, category_id,
       count(*) AS carts, count(*) FILTER (WHERE bought) AS purchased,
       count(*) FILTER (WHERE bought) / count(*) AS conversion_rate
FROM carts GROUP BY 1, 2
