-- Steps from page to page by one address, at most 1,800 s apart, and their share of all steps from the page.
WITH parts AS (SELECT seq, string_split(line, ' ') AS p FROM access_log
), req AS (
  SELECT seq, p[1] AS ip, epoch(try_strptime(p[4], '%d/%m/%Y:%H:%M:%S')) AS t, p[7] AS url
  FROM parts WHERE len(p) >= 7 AND try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
), following AS (
  SELECT url, t, lead(url) OVER w AS next_url, lead(t) OVER w AS next_t
  FROM req WHERE NOT (url LIKE '%.css' OR url LIKE '%.js') WINDOW w AS (PARTITION BY ip ORDER BY t, seq)
)
SELECT url AS from_url, next_url AS to_url, count(*) AS steps,
       count(*) / sum(count(*)) OVER (PARTITION BY url) AS share
FROM following WHERE next_url <> url AND next_t - t <= 1800 GROUP BY url, next_url
