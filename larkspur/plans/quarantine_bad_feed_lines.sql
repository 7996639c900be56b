-- Feed lines that their topic's layout rejects, and lines of other topics.
WITH f AS (SELECT seq, topic, line, list_transform(string_split(line, ','), lambda x: trim(x)) AS p FROM feed_lines
), good AS (
  SELECT seq FROM f WHERE
    (topic IN ('behavior', 'adclick') AND len(p) >= 5
      AND regexp_matches(p[1], '^[+-]?[0-9]+$') AND try_cast(p[1] AS BIGINT) IS NOT NULL
      AND regexp_matches(p[5], '^[+-]?[0-9]+$') AND try_cast(p[5] AS BIGINT) IS NOT NULL
      AND regexp_matches(p[2], '^[+-]?[0-9]+$') AND try_cast(p[2] AS BIGINT) IS NOT NULL
      AND (topic = 'adclick' OR (regexp_matches(p[3], '^[+-]?[0-9]+$') AND try_cast(p[3] AS INTEGER) IS NOT NULL)))
    OR (topic IN ('login', 'order') AND len(p) >= 4
      AND regexp_matches(p[1], '^[+-]?[0-9]+$') AND try_cast(p[1] AS BIGINT) IS NOT NULL
      AND regexp_matches(p[4], '^[+-]?[0-9]+$') AND try_cast(p[4] AS BIGINT) IS NOT NULL)
)
SELECT seq, topic, line FROM f WHERE seq NOT IN (SELECT seq FROM good)
