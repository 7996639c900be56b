-- Accounts connected by addresses they log in from on at least two days.
WITH RECURSIVE regular AS (
  SELECT user_id, ip FROM login_events
  WHERE event_type = 'success' AND ip IS NOT NULL AND user_id IS NOT NULL
  GROUP BY user_id, ip HAVING count(DISTINCT floor(epoch_s / 86400)) >= 2
), links AS (
  SELECT DISTINCT x.user_id AS a, y.user_id AS b
  FROM regular x JOIN regular y ON x.ip = y.ip AND x.user_id <> y.user_id
), reach AS (
  SELECT a AS user_id, a AS other FROM links
  UNION
  SELECT r.user_id, l.b FROM reach r JOIN links l ON l.a = r.other
)
SELECT user_id, min(other) AS group_id, count(*) AS members FROM reach GROUP BY user_id
