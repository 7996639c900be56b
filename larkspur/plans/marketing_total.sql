-- Non-uninstall marketing events per ten-second window starting every second.
WITH ev AS (SELECT DISTINCT seq, epoch_ms FROM app_marketing WHERE behavior <> 'UNINSTALL'
), spread AS (
  SELECT (CAST(floor(epoch_ms / 1000) AS BIGINT) - k) * 1000 AS ws FROM ev CROSS JOIN range(0, 10) AS t(k)
)
SELECT strftime(make_timestamp(ws * 1000), '%Y/%m/%d-%H:%M:%S') AS window_start,
       strftime(make_timestamp((ws + 10000) * 1000), '%Y/%m/%d-%H:%M:%S') AS window_end, count(*) AS cnt
FROM spread GROUP BY ws
