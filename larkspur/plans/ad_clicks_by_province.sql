-- Clicks per province per one-hour window starting every five seconds.
WITH clicks AS (SELECT DISTINCT seq, province, epoch_s FROM ad_clicks WHERE province IS NOT NULL
), spread AS (
  SELECT (CAST(floor(epoch_s / 5) AS BIGINT) - k) * 5 + 3600 AS we, province
  FROM clicks CROSS JOIN range(0, 720) AS t(k)
)
SELECT make_timestamp(we * 1000000) AS window_end, province, count(*) AS cnt FROM spread GROUP BY we, province
