-- For every click, how many clicks came just before it from its user and on its ad.
WITH c AS (SELECT DISTINCT seq, user_id, ad_id, epoch_s FROM ad_clicks
), by_user AS (
  SELECT a.seq, count(*) FILTER (a.epoch_s - b.epoch_s <= 60) AS c60,
         count(*) FILTER (a.epoch_s - b.epoch_s <= 3600) AS c1h,
         count(*) FILTER (a.epoch_s - b.epoch_s <= 86400) AS c24h,
         count(DISTINCT b.ad_id) FILTER (a.epoch_s - b.epoch_s <= 3600) AS ads, a.epoch_s - max(b.epoch_s) AS gap
  FROM c a JOIN c b ON a.user_id = b.user_id AND (b.epoch_s < a.epoch_s OR b.epoch_s = a.epoch_s AND b.seq < a.seq)
  GROUP BY a.seq, a.epoch_s
), by_ad AS (
  SELECT a.seq, count(*) AS c60
  FROM c a JOIN c b ON a.ad_id = b.ad_id AND b.epoch_s BETWEEN a.epoch_s - 60 AND a.epoch_s
       AND (b.epoch_s < a.epoch_s OR b.seq < a.seq) GROUP BY a.seq
)
SELECT c.seq, user_id, ad_id, coalesce(u.c60, 0) AS user_clicks_60s, coalesce(c1h, 0) AS user_clicks_1h,
       coalesce(c24h, 0) AS user_clicks_24h, coalesce(ads, 0) AS user_ads_1h, gap AS user_gap_s,
       coalesce(d.c60, 0) AS ad_clicks_60s
FROM c LEFT JOIN by_user u USING (seq) LEFT JOIN by_ad d USING (seq)
