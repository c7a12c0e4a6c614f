WITH current_users AS (
  SELECT * FROM users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
)
SELECT zip, count(*) AS n_users, avg(age) AS avg_age
FROM current_users WHERE zip IS NOT NULL AND age IS NOT NULL GROUP BY 1
