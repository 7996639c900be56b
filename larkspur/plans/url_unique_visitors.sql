-- Hits and distinct client addresses per non-asset URL per tumbling UTC hour.
WITH parts AS (SELECT seq, server, string_split(line, ' ') AS p FROM access_log
), req AS (
  SELECT seq, server, p[1] AS ip, p[3] AS user_id, try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') AS ts,
         p[6] AS method, p[7] AS url
  FROM parts WHERE len(p) >= 7 AND try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
)
SELECT make_timestamp((CAST(floor(epoch(ts) / 3600) AS BIGINT) * 3600 + 3600) * 1000000) AS window_end,
       url, count(*) AS hits, count(DISTINCT ip) AS visitors
FROM req WHERE NOT (url LIKE '%.css' OR url LIKE '%.js') GROUP BY 1, 2
