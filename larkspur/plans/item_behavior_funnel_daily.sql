-- Views, cart adds, favourites, purchases and buyers per item and UTC day.
WITH rows AS (
  SELECT DISTINCT seq, item_id, user_id, epoch_s, trim(behavior) AS b FROM user_behavior
  WHERE trim(behavior) IN ('pv', 'cart', 'fav', 'buy')
)
SELECT DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS day, item_id,
       count(*) FILTER (WHERE b = 'pv') AS pv, count(*) FILTER (WHERE b = 'cart') AS cart,
       count(*) FILTER (WHERE b = 'fav') AS fav, count(*) FILTER (WHERE b = 'buy') AS buy,
       count(DISTINCT user_id) FILTER (WHERE b = 'buy') AS buyers
FROM rows GROUP BY 1, 2
