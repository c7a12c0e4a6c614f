WITH checked AS (
  SELECT line_no, string_split(line, '::') AS f,
         CASE WHEN len(f) < 5 THEN 'short'
              WHEN regexp_full_match(f[1], '[+-]?[0-9]{1,18}')
               AND regexp_full_match(f[3], '([+-]?[0-9]{1,9})?')
               AND regexp_full_match(f[4], '([+-]?[0-9]{1,9})?') THEN 'ok'
              ELSE 'bad_number' END AS status,
         CASE WHEN status = 'ok' THEN f END AS v
  FROM user_lines WHERE line <> ''
)
SELECT line_no, status, v[1]::BIGINT AS user_id, v[2] AS gender, nullif(v[3], '')::INTEGER AS age,
       nullif(v[4], '')::INTEGER AS occupation, v[5] AS zip
FROM checked
