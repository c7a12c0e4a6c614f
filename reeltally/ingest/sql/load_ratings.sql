WITH checked AS (
  SELECT line_no, string_split(line, '::') AS f,
         CASE WHEN len(f) < 3 THEN 'short'
              WHEN regexp_full_match(f[1], '[+-]?[0-9]{1,18}')
               AND regexp_full_match(f[2], '[+-]?[0-9]{1,18}')
               AND regexp_full_match(f[3], '[+-]?[0-9]{1,18}([.][0-9]+)?') THEN 'ok'
              ELSE 'bad_number' END AS status,
         CASE WHEN status = 'ok' THEN f END AS v
  FROM rating_lines WHERE line <> ''
)
SELECT line_no, status, v[1]::BIGINT AS user_id, v[2]::BIGINT AS movie_id, v[3]::DOUBLE AS rating,
       CASE WHEN regexp_full_match(v[4], '[+-]?[0-9]{1,18}') THEN v[4]::BIGINT END AS ts
FROM checked
