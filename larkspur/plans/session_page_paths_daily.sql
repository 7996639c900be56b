-- Page-view sessions per visitor and UTC day: a gap of more than 30 minutes starts a new session.
WITH v AS (
  SELECT DISTINCT seq, user_id, epoch_s FROM user_behavior
  WHERE trim(behavior) = 'pv' AND user_id IS NOT NULL
), d AS (SELECT *, CAST(floor(epoch_s / 86400) AS BIGINT) AS dn FROM v
), g AS (
  SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER (PARTITION BY user_id, dn ORDER BY epoch_s, seq) <= 1800
                 THEN 0 ELSE 1 END AS brk
  FROM d
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id, dn ORDER BY epoch_s, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g)
SELECT DATE '1970-01-01' + CAST(dn AS INTEGER) AS day, user_id,
       make_timestamp(min(epoch_s) * 1000000) AS session_start,
       make_timestamp(max(epoch_s) * 1000000) AS last_view, count(*) AS views
FROM s GROUP BY dn, user_id, sid
