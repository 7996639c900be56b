-- For each page view, the distinct offsets among its hour's views so far.
WITH RECURSIVE views AS (
  SELECT DISTINCT seq, user_id, epoch_s FROM user_behavior
  WHERE trim(behavior) = 'pv' AND user_id IS NOT NULL
), ids AS (
  SELECT DISTINCT user_id, CAST(user_id AS VARCHAR) AS txt FROM views
), walk(user_id, txt, pos, h) AS (
  SELECT user_id, txt, 0, CAST(0 AS BIGINT) FROM ids
  UNION ALL
  SELECT user_id, txt, pos + 1, (h * 61 + ascii(substr(txt, pos + 1, 1))) % 536870912
  FROM walk WHERE pos < length(txt)
), tagged AS (
  SELECT v.seq, v.user_id, v.epoch_s, CAST(floor(v.epoch_s / 3600) AS BIGINT) AS hr, w.h AS off
  FROM views v JOIN walk w ON w.user_id = v.user_id AND w.pos = length(w.txt)
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY hr, off ORDER BY epoch_s, seq) = 1 AS is_first FROM tagged
)
SELECT seq, make_timestamp((hr * 3600 + 3600) * 1000000) AS window_end, user_id,
       sum(CAST(is_first AS BIGINT)) OVER (PARTITION BY hr ORDER BY epoch_s, seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uv
FROM firsts
