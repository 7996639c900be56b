-- Typed requests from the web server log lines that parse.
WITH parts AS (SELECT seq, server, string_split(line, ' ') AS p FROM access_log
), req AS (
  SELECT seq, server, p[1] AS ip, p[3] AS user_id, try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') AS ts,
         p[6] AS method, p[7] AS url
  FROM parts WHERE len(p) >= 7 AND try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
)
SELECT seq, server, ip, user_id, ts, method, url FROM req
