-- Rows arriving more than 3 s behind the greatest earlier event time, per table and UTC day.
WITH ev AS (
  SELECT 'user_behavior' AS tbl, seq, epoch_s * 1000 AS t FROM (SELECT DISTINCT seq, epoch_s FROM user_behavior)
  UNION ALL SELECT 'ad_clicks', seq, epoch_s * 1000 FROM (SELECT DISTINCT seq, epoch_s FROM ad_clicks)
  UNION ALL SELECT 'login_events', seq, epoch_s * 1000 FROM (SELECT DISTINCT seq, epoch_s FROM login_events)
  UNION ALL SELECT 'order_events', seq, epoch_s * 1000 FROM (SELECT DISTINCT seq, epoch_s FROM order_events)
  UNION ALL SELECT 'app_marketing', seq, epoch_ms FROM (SELECT DISTINCT seq, epoch_ms FROM app_marketing)
), seen AS (
  SELECT *, max(t) OVER (PARTITION BY tbl ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM ev
)
SELECT tbl AS "table", DATE '1970-01-01' + CAST(floor(t / 86400000) AS INTEGER) AS day, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(m - t, 0) > 3000) AS late_rows,
       max(greatest(coalesce(m - t, 0), 0)) / 1000 AS max_lateness_s
FROM seen GROUP BY 1, 2
