WITH current_users AS (
  SELECT * FROM users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
), exported AS (
  SELECT f[1]::BIGINT AS user_id, f[2] AS gender, nullif(f[3], '')::INTEGER AS age,
         nullif(f[4], '')::INTEGER AS occupation, f[5] AS zip
  FROM (SELECT line_no, string_split(line, '::') AS f FROM user_lines)
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[+-]?[0-9]{1,18}')
    AND regexp_full_match(f[3], '([+-]?[0-9]{1,9})?')
    AND regexp_full_match(f[4], '([+-]?[0-9]{1,9})?')
  QUALIFY row_number() OVER (PARTITION BY f[1]::BIGINT ORDER BY line_no DESC) = 1
)
SELECT e.*,
       CASE WHEN s.user_id IS NULL THEN 'inserted'
            WHEN e.gender IS NOT DISTINCT FROM s.gender AND e.age IS NOT DISTINCT FROM s.age
             AND e.occupation IS NOT DISTINCT FROM s.occupation
             AND e.zip IS NOT DISTINCT FROM s.zip THEN 'unchanged'
            ELSE 'updated' END AS action
FROM exported e LEFT JOIN current_users s ON e.user_id = s.user_id
UNION ALL
SELECT user_id, gender, age, occupation, zip, 'kept'
FROM current_users ANTI JOIN exported USING (user_id)
