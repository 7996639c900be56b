-- Behavior events with spelling, missing categories and times of reset clocks repaired.
WITH e AS (SELECT DISTINCT seq, user_id, item_id, category_id, behavior, epoch_s FROM user_behavior
), numbered AS (
  SELECT *, epoch_s BETWEEN 0 AND 86399 AS reset,
         count(*) FILTER (NOT epoch_s BETWEEN 0 AND 86399) OVER (ORDER BY seq) AS good FROM e
), times AS (
  SELECT r.seq, max(g.epoch_s) AS t FROM numbered r
  JOIN numbered g ON NOT g.reset AND g.good > r.good - 20 AND g.good <= r.good WHERE r.reset GROUP BY r.seq
), most AS (
  SELECT item_id, category_id AS c FROM e WHERE category_id IS NOT NULL GROUP BY item_id, category_id
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, category_id) = 1
), fixed AS (
  SELECT n.*, coalesce(category_id, c) AS category, coalesce(t, epoch_s) AS new_time,
         translate(trim(behavior, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
  FROM numbered n LEFT JOIN times USING (seq) LEFT JOIN most USING (item_id)
)
SELECT seq, user_id, item_id, category AS category_id, word AS behavior, new_time AS epoch_s,
       category IS DISTINCT FROM category_id OR word <> behavior OR new_time <> epoch_s AS repaired FROM fixed
