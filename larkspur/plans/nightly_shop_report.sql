-- One row per UTC day with the figures of all event tables.
WITH ub AS (SELECT DISTINCT seq, user_id, trim(behavior, ' ') AS b, floor(epoch_s / 86400) AS d FROM user_behavior
), ac AS (
  SELECT floor(epoch_s / 86400) AS d, row_number() OVER (
    PARTITION BY user_id, ad_id, floor(epoch_s / 86400) ORDER BY epoch_s, seq) AS n
  FROM (SELECT DISTINCT seq, user_id, ad_id, epoch_s FROM ad_clicks)
), le AS (
  SELECT floor(epoch_s / 86400) AS d, event_type = 'fail' AND user_id IS NOT NULL
         AND lead(event_type) OVER w = 'fail' AND lead(epoch_s) OVER w - epoch_s < 2 AS warns
  FROM (SELECT DISTINCT seq, user_id, event_type, epoch_s FROM login_events)
  WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), oe AS (SELECT DISTINCT seq, order_id, event_type, epoch_s FROM order_events
), paid AS (
  SELECT DISTINCT c.seq FROM oe c JOIN oe p ON p.order_id = c.order_id AND p.event_type = 'pay'
   AND (p.epoch_s, p.seq) > (c.epoch_s, c.seq) AND p.epoch_s - c.epoch_s < 900
  WHERE c.event_type = 'create'
), parts AS (
  SELECT d, count(*) FILTER (b = 'pv') AS pv, count(DISTINCT user_id) FILTER (b = 'pv') AS uv,
         count(DISTINCT user_id) FILTER (b = 'buy') AS buyers, 0 AS clicks, 0 AS rejected, 0 AS warnings,
         0 AS creates, 0 AS paid, 0 AS marketing FROM ub GROUP BY d
  UNION ALL SELECT d, 0, 0, 0, count(*), count(*) FILTER (n > 101), 0, 0, 0, 0 FROM ac GROUP BY d
  UNION ALL SELECT d, 0, 0, 0, 0, 0, count(*) FILTER (warns), 0, 0, 0 FROM le GROUP BY d
  UNION ALL SELECT floor(epoch_s / 86400), 0, 0, 0, 0, 0, 0, count(*) FILTER (event_type = 'create'),
                   count(paid.seq), 0 FROM oe LEFT JOIN paid USING (seq) GROUP BY 1
  UNION ALL SELECT floor(epoch_ms / 86400000), 0, 0, 0, 0, 0, 0, 0, 0,
                   count(*) FILTER (behavior IS DISTINCT FROM 'UNINSTALL')
  FROM (SELECT DISTINCT seq, behavior, epoch_ms FROM app_marketing) GROUP BY 1
)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, sum(pv) AS pv, sum(uv) AS uv, sum(buyers) AS buyers,
       sum(clicks) AS ad_clicks, sum(rejected) AS ad_rejected, sum(warnings) AS login_warnings,
       sum(creates) AS orders, sum(paid) AS orders_paid, sum(creates) - sum(paid) AS orders_timed_out,
       sum(marketing) AS marketing_events
FROM parts GROUP BY d
