-- Top 5 client addresses per ten-minute window starting every five minutes.
WITH parts AS (SELECT seq, server, string_split(line, ' ') AS p FROM access_log
), req AS (
  SELECT seq, server, p[1] AS ip, p[3] AS user_id, try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') AS ts,
         p[6] AS method, p[7] AS url
  FROM parts WHERE len(p) >= 7 AND try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
)
, spread AS (
  SELECT (CAST(floor(epoch(ts) / 300) AS BIGINT) - k) * 300 + 600 AS we, ip
  FROM req CROSS JOIN range(0, 2) AS t(k)
), counts AS (SELECT we, ip, count(*) AS cnt FROM spread GROUP BY we, ip
), ranked AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, ip) AS rnk FROM counts)
SELECT make_timestamp(we * 1000000) AS window_end, CAST(rnk AS INTEGER) AS rank, ip, cnt
FROM ranked WHERE rnk <= 5
