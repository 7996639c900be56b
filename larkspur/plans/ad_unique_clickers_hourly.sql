-- Clicks and distinct clickers per ad and tumbling UTC hour.
WITH clicks AS (SELECT DISTINCT seq, user_id, ad_id, epoch_s FROM ad_clicks)
SELECT make_timestamp((CAST(floor(epoch_s / 3600) AS BIGINT) * 3600 + 3600) * 1000000) AS window_end,
       ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM clicks GROUP BY 1, 2
