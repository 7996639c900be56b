-- One warning per capped user, ad and day, at the 102nd click.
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
SELECT user_id, ad_id, day, seq AS warn_seq, make_timestamp(epoch_s * 1000000) AS warn_ts,
       'click over100today' AS msg
FROM st WHERE status = 'warn'
