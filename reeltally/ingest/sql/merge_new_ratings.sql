SELECT * FROM (
  SELECT user_id, movie_id, rating, ts, 'stored' AS source FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  UNION ALL
  SELECT f[1]::BIGINT, f[2]::BIGINT, f[3]::DOUBLE,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]{1,18}') THEN f[4]::BIGINT END, 'new'
  FROM (SELECT string_split(line, '::') AS f FROM rating_lines)
  WHERE regexp_full_match(f[1], '[+-]?[0-9]{1,18}') AND regexp_full_match(f[2], '[+-]?[0-9]{1,18}')
    AND regexp_full_match(f[3], '[+-]?[0-9]{1,18}([.][0-9]+)?')
)
QUALIFY row_number() OVER (
  PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC, source = 'new') = 1
