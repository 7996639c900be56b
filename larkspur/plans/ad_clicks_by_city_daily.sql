-- Clicks, passed clicks and distinct clickers per province, city and UTC day.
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
SELECT day, province, city, count(*) AS clicks, count(*) FILTER (WHERE status = 'pass') AS passed,
       count(DISTINCT user_id) AS users
FROM st WHERE province IS NOT NULL AND city IS NOT NULL GROUP BY day, province, city
