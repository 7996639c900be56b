-- Typed login events from the feed lines that fit the layout.
WITH f AS (SELECT seq, list_transform(string_split(line, ','), lambda x: trim(x)) AS p FROM feed_lines WHERE topic = 'login'
), ok AS (
  SELECT seq, p FROM f WHERE len(p) >= 4
    AND regexp_matches(p[1], '^[+-]?[0-9]+$') AND try_cast(p[1] AS BIGINT) IS NOT NULL
    AND regexp_matches(p[4], '^[+-]?[0-9]+$') AND try_cast(p[4] AS BIGINT) IS NOT NULL
)
SELECT seq, CAST(p[1] AS BIGINT) AS user_id, p[2] AS ip, p[3] AS event_type,
       make_timestamp(CAST(p[4] AS BIGINT) * 1000000) AS ts
FROM ok
