-- Top 3 viewed items per category and tumbling UTC hour.
WITH views AS (
  SELECT DISTINCT seq, category_id, item_id, epoch_s FROM user_behavior
  WHERE trim(behavior) = 'pv' AND category_id IS NOT NULL
), counts AS (
  SELECT CAST(floor(epoch_s / 3600) AS BIGINT) * 3600 + 3600 AS we, category_id, item_id, count(*) AS cnt
  FROM views GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY we, category_id ORDER BY cnt DESC, item_id) AS rnk FROM counts
)
SELECT make_timestamp(we * 1000000) AS window_end, category_id, CAST(rnk AS INTEGER) AS rank, item_id, cnt
FROM ranked WHERE rnk <= 3
