WITH counts AS (
  SELECT t[1]::BIGINT AS user_id, count(*) AS n_ratings
  FROM (SELECT regexp_extract_all(line, '[^:]+') AS t FROM rating_lines)
  WHERE len(t) >= 2 AND regexp_full_match(t[1], '[+-]?[0-9]{1,18}') GROUP BY 1
), people AS (
  SELECT f[1]::BIGINT AS user_id, f[2] AS gender, f[3] AS age
  FROM (SELECT line_no, string_split(line, '::') AS f FROM user_lines)
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]{1,18}')
  QUALIFY row_number() OVER (PARTITION BY f[1]::BIGINT ORDER BY line_no DESC) = 1
)
SELECT user_id, age, gender, n_ratings,
       row_number() OVER (ORDER BY n_ratings DESC, user_id::VARCHAR) AS position
FROM counts LEFT JOIN people USING (user_id)
QUALIFY rank() OVER (ORDER BY n_ratings DESC) <= 10
