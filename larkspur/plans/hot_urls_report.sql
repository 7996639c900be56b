-- One text leaderboard per window of the top 4 non-asset URLs.
WITH parts AS (SELECT seq, server, string_split(line, ' ') AS p FROM access_log
), req AS (
  SELECT seq, server, p[1] AS ip, p[3] AS user_id, try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') AS ts,
         p[6] AS method, p[7] AS url
  FROM parts WHERE len(p) >= 7 AND try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
)
, spread AS (
  SELECT (CAST(floor(epoch(ts) / 300) AS BIGINT) - k) * 300 + 600 AS we, url
  FROM req CROSS JOIN range(0, 2) AS t(k) WHERE NOT (url LIKE '%.css' OR url LIKE '%.js')
), counts AS (SELECT we, url, count(*) AS cnt FROM spread GROUP BY we, url
), ranked AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, url) AS rnk FROM counts)
SELECT make_timestamp(we * 1000000) AS window_end,
       'time: ' || strftime(make_timestamp(we * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10) ||
       string_agg('No' || rnk || ': url=' || url || ' hits=' || cnt, chr(10) ORDER BY rnk) AS report
FROM ranked WHERE rnk <= 4 GROUP BY we
