-- Passed clicks per province per one-hour window starting every five seconds.
WITH clicks AS (SELECT DISTINCT seq, user_id, ad_id, province, city, epoch_s FROM ad_clicks
), tagged AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST(floor(epoch_s / 86400) AS BIGINT)
                            ORDER BY epoch_s, seq) AS click_no
  FROM clicks
), st AS (
  SELECT *, CASE WHEN click_no <= 101 THEN 'pass' WHEN click_no = 102 THEN 'warn' ELSE 'drop' END AS status
  FROM tagged
)
, spread AS (
  SELECT (CAST(floor(epoch_s / 5) AS BIGINT) - k) * 5 + 3600 AS we, province
  FROM st CROSS JOIN range(0, 720) AS t(k) WHERE status = 'pass' AND province IS NOT NULL
)
SELECT make_timestamp(we * 1000000) AS window_end, province, count(*) AS cnt FROM spread GROUP BY we, province
