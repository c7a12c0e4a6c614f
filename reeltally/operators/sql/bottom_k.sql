WITH current_users AS (
  SELECT * FROM users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
)
SELECT user_id, age FROM current_users WHERE age IS NOT NULL ORDER BY age, user_id LIMIT 105
