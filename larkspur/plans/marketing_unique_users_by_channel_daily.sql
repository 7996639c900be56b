-- Events and distinct devices per channel, behaviour and UTC day.
WITH ev AS (SELECT DISTINCT seq, user_id, behavior, channel, epoch_ms FROM app_marketing WHERE channel IS NOT NULL)
SELECT DATE '1970-01-01' + CAST(floor(epoch_ms / 86400000) AS INTEGER) AS day, channel, behavior,
       count(*) AS events, count(DISTINCT user_id) AS devices
FROM ev GROUP BY 1, 2, 3
