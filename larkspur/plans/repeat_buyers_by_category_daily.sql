-- Per UTC day and category: buyers, and buyers who had bought in that category on an earlier day.
WITH days AS (
  SELECT DISTINCT category_id, user_id, CAST(floor(epoch_s / 86400) AS BIGINT) AS dn
  FROM user_behavior
  WHERE trim(behavior) = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL
), firsts AS (SELECT category_id, user_id, min(dn) AS first_dn FROM days GROUP BY 1, 2)
SELECT DATE '1970-01-01' + CAST(d.dn AS INTEGER) AS day, d.category_id,
       count(*) AS buyers, count(*) FILTER (WHERE d.dn > f.first_dn) AS repeat_buyers
FROM days d JOIN firsts f USING (category_id, user_id)
GROUP BY d.dn, d.category_id
