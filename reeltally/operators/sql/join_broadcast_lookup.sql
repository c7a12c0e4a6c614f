WITH current_users AS (
  SELECT * FROM users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
)
SELECT user_id, movie_id, occupation, zip FROM ratings LEFT JOIN current_users USING (user_id)
