-- Top 4 non-asset URLs of each server per ten-minute window starting every five minutes.
WITH parts AS (SELECT seq, server, string_split(line, ' ') AS p FROM access_log
), req AS (
  SELECT server, try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') AS ts, p[7] AS url
  FROM parts WHERE len(p) >= 7 AND try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
), spread AS (
  SELECT (CAST(floor(epoch(ts) / 300) AS BIGINT) - k) * 300 + 600 AS we, server, url
  FROM req CROSS JOIN range(0, 2) AS t(k) WHERE NOT (url LIKE '%.css' OR url LIKE '%.js')
), counts AS (SELECT we, server, url, count(*) AS cnt FROM spread GROUP BY we, server, url
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY server, we ORDER BY cnt DESC, url) AS rnk FROM counts)
SELECT make_timestamp(we * 1000000) AS window_end, server, CAST(rnk AS INTEGER) AS rank, url, cnt
FROM ranked WHERE rnk <= 4
