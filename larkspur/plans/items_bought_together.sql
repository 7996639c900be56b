-- Pairs of items in one visitor's purchases of one day, and their lift.
WITH b AS (
  SELECT DISTINCT user_id, CAST(floor(epoch_s / 86400) AS BIGINT) AS day, item_id
  FROM user_behavior WHERE trim(behavior, ' ') = 'buy' AND user_id IS NOT NULL
), n AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id
), total AS (SELECT count(*) AS t FROM (SELECT DISTINCT user_id, day FROM b))
SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS baskets, na.n AS baskets_a, nb.n AS baskets_b,
       count(*) * (SELECT t FROM total) / (na.n * nb.n) AS lift
FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.item_id < y.item_id
JOIN n na ON na.item_id = x.item_id JOIN n nb ON nb.item_id = y.item_id
GROUP BY x.item_id, y.item_id, na.n, nb.n
