-- Top 3 ads by passed clicks per province and UTC day.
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
, counts AS (
  SELECT day, province, ad_id, count(*) AS cnt FROM st
  WHERE status = 'pass' AND province IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, province ORDER BY cnt DESC, ad_id) AS rnk FROM counts
)
SELECT day, province, CAST(rnk AS INTEGER) AS rank, ad_id, cnt FROM ranked WHERE rnk <= 3
