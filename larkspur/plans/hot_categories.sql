-- Top 3 viewed categories per one-hour window starting every five minutes.
WITH views AS (
  SELECT DISTINCT seq, category_id, epoch_s FROM user_behavior WHERE trim(behavior) = 'pv' AND category_id IS NOT NULL
), spread AS (
  SELECT (CAST(floor(epoch_s / 300) AS BIGINT) - k) * 300 + 3600 AS we, category_id
  FROM views CROSS JOIN range(0, 12) AS t(k)
), counts AS (
  SELECT we, category_id, count(*) AS cnt FROM spread GROUP BY we, category_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, category_id) AS rnk FROM counts
)
SELECT make_timestamp(we * 1000000) AS window_end, CAST(rnk AS INTEGER) AS rank, category_id, cnt
FROM ranked WHERE rnk <= 3
