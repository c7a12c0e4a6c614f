WITH parsed AS (
  SELECT try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[4] AS BIGINT) AS ts
  FROM (SELECT string_split(line, '::') AS f FROM rating_lines)
  WHERE regexp_full_match(f[1], '[+-]?[0-9]{1,18}') AND regexp_full_match(f[4], '[+-]?[0-9]{1,18}')
), counts AS (
  SELECT date_trunc('month', (DATE '1970-01-01' + (ts // 86400)::INTEGER))::DATE AS month,
         user_id, count(*) AS n_ratings
  FROM parsed WHERE ts > 0 AND ts < 4294967296 GROUP BY 1, 2
)
SELECT *, rank() OVER (PARTITION BY month ORDER BY n_ratings DESC) AS rank
FROM counts QUALIFY rank <= 10
