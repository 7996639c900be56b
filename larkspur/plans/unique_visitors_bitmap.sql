-- Distinct 2^29-bit offsets of viewer ids per tumbling UTC hour, computed with a
-- recursive walk over the characters of each id's decimal text.
WITH RECURSIVE ids AS (
  SELECT DISTINCT user_id, CAST(user_id AS VARCHAR) AS txt FROM user_behavior
  WHERE trim(behavior) = 'pv' AND user_id IS NOT NULL
), walk(user_id, txt, pos, h) AS (
  SELECT user_id, txt, 0, CAST(0 AS BIGINT) FROM ids
  UNION ALL
  SELECT user_id, txt, pos + 1, (h * 61 + ascii(substr(txt, pos + 1, 1))) % 536870912
  FROM walk WHERE pos < length(txt)
), offsets AS (
  SELECT user_id, h AS off FROM walk WHERE pos = length(txt)
)
SELECT make_timestamp((CAST(floor(b.epoch_s / 3600) AS BIGINT) * 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT o.off) AS uv
FROM user_behavior b JOIN offsets o USING (user_id)
WHERE trim(b.behavior) = 'pv' GROUP BY 1
