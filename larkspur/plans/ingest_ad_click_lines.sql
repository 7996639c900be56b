-- Typed ad clicks from the feed lines that fit the layout.
WITH f AS (SELECT seq, list_transform(string_split(line, ','), lambda x: trim(x)) AS p FROM feed_lines WHERE topic = 'adclick'
), ok AS (
  SELECT seq, p FROM f WHERE len(p) >= 5
    AND regexp_matches(p[1], '^[+-]?[0-9]+$') AND try_cast(p[1] AS BIGINT) IS NOT NULL
    AND regexp_matches(p[2], '^[+-]?[0-9]+$') AND try_cast(p[2] AS BIGINT) IS NOT NULL
    AND regexp_matches(p[5], '^[+-]?[0-9]+$') AND try_cast(p[5] AS BIGINT) IS NOT NULL
)
SELECT seq, CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS ad_id, p[3] AS province, p[4] AS city,
       make_timestamp(CAST(p[5] AS BIGINT) * 1000000) AS ts
FROM ok
