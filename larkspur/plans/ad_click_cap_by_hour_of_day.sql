-- Per hour of the UTC day: clicks, clicks rejected by the daily cap of 100 per user and ad, warnings.
WITH clicks AS (SELECT DISTINCT seq, user_id, ad_id, epoch_s FROM ad_clicks
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, CAST(floor(epoch_s / 86400) AS BIGINT)
                               ORDER BY epoch_s, seq) AS click_no
  FROM clicks)
SELECT CAST(floor((epoch_s - 86400 * floor(epoch_s / 86400)) / 3600) AS INTEGER) AS hour_of_day,
       count(*) AS clicks, count(*) FILTER (WHERE click_no > 101) AS rejected,
       count(*) FILTER (WHERE click_no = 102) AS warnings
FROM numbered GROUP BY 1
