WITH current_users AS (
  SELECT * FROM users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
)
SELECT user_id, age, gender, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies
FROM ratings LEFT JOIN current_users USING (user_id) WHERE user_id IS NOT NULL GROUP BY 1, 2, 3
