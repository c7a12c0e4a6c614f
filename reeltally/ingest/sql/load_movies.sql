WITH checked AS (
  SELECT line_no, string_split(line, '::') AS f,
         CASE WHEN len(f) < 3 THEN 'short'
              WHEN regexp_full_match(f[1], '[+-]?[0-9]{1,18}') THEN 'ok'
              ELSE 'bad_number' END AS status,
         CASE WHEN status = 'ok' THEN f END AS v
  FROM movie_lines WHERE line <> ''
)
SELECT line_no, status, v[1]::BIGINT AS movie_id, v[2] AS title, v[3] AS genres FROM checked
