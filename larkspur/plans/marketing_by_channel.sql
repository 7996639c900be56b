-- Non-uninstall marketing events per behaviour and channel per one-hour window starting every second.
WITH ev AS (
  SELECT DISTINCT seq, behavior, channel, epoch_ms FROM app_marketing
  WHERE behavior <> 'UNINSTALL' AND channel IS NOT NULL
), spread AS (
  SELECT (CAST(floor(epoch_ms / 1000) AS BIGINT) - k) * 1000 AS ws, behavior, channel
  FROM ev CROSS JOIN range(0, 3600) AS t(k)
)
SELECT strftime(make_timestamp(ws * 1000), '%Y/%m/%d-%H:%M:%S') AS window_start,
       strftime(make_timestamp((ws + 3600000) * 1000), '%Y/%m/%d-%H:%M:%S') AS window_end,
       behavior, channel, count(*) AS cnt
FROM spread GROUP BY ws, behavior, channel
