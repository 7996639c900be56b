-- Share of uninstall events per channel and UTC day.
WITH ev AS (SELECT DISTINCT seq, behavior, channel, epoch_ms FROM app_marketing WHERE channel IS NOT NULL)
SELECT DATE '1970-01-01' + CAST(floor(epoch_ms / 86400000) AS INTEGER) AS day, channel,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'UNINSTALL') AS uninstalls,
       (count(*) FILTER (WHERE behavior = 'UNINSTALL')) / count(*) AS share
FROM ev GROUP BY 1, 2
