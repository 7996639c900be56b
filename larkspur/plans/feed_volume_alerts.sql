-- Events per table and hour beside the median at the same hour of the other days.
WITH e AS (
  SELECT 'user_behavior' AS tbl, seq, epoch_s AS t FROM user_behavior
  UNION SELECT 'ad_clicks', seq, epoch_s FROM ad_clicks
  UNION SELECT 'login_events', seq, epoch_s FROM login_events
  UNION SELECT 'order_events', seq, epoch_s FROM order_events
  UNION SELECT 'app_marketing', seq, CAST(floor(epoch_ms / 1000) AS BIGINT) FROM app_marketing
), per_hour AS (
  SELECT tbl, CAST(floor(t / 3600) AS BIGINT) AS h, count(*) AS n FROM e WHERE t < 0 OR t >= 86400 GROUP BY ALL
), grid AS (
  SELECT t.tbl, h.h, coalesce(n, 0) AS n
  FROM (SELECT DISTINCT h FROM per_hour) h
  CROSS JOIN (VALUES ('user_behavior'), ('ad_clicks'), ('login_events'), ('order_events'), ('app_marketing')) t(tbl)
  LEFT JOIN per_hour p ON p.tbl = t.tbl AND p.h = h.h
), judged AS (
  SELECT a.tbl, a.h, a.n, median(b.n) AS expected
  FROM grid a LEFT JOIN grid b ON a.tbl = b.tbl AND a.h <> b.h AND (a.h - b.h) % 24 = 0 GROUP BY ALL
)
SELECT tbl AS "table", make_timestamp((h + 1) * 3600000000) AS window_end, n AS events, expected,
       CASE WHEN n < expected / 2 THEN 'low' WHEN n > expected * 2 THEN 'high' ELSE 'normal' END AS status
FROM judged
