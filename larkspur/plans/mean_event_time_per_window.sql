-- Views and floor(mean epoch second) per item and sliding hour window.
WITH views AS (
  SELECT DISTINCT seq, item_id, epoch_s FROM user_behavior WHERE trim(behavior) = 'pv'
), spread AS (
  SELECT (CAST(floor(epoch_s / 300) AS BIGINT) - k) * 300 + 3600 AS we, item_id, epoch_s
  FROM views CROSS JOIN range(0, 12) AS t(k)
)
SELECT make_timestamp(we * 1000000) AS window_end, item_id, count(*) AS views,
       CAST(CAST(floor(sum(epoch_s) / count(*)) AS BIGINT) AS DOUBLE) AS mean_epoch_s
FROM spread GROUP BY we, item_id
