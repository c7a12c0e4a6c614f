WITH current_users AS (
  SELECT * FROM users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
), current_movies AS (
  SELECT * FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)
SELECT movie_id, title,
       count(*) FILTER (gender = 'M') AS n_male, count(*) FILTER (gender = 'F') AS n_female,
       avg(rating) FILTER (gender = 'M') AS mean_male,
       avg(rating) FILTER (gender = 'F') AS mean_female, mean_male - mean_female AS gap
FROM ratings JOIN current_users USING (user_id) LEFT JOIN current_movies USING (movie_id)
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY 1, 2 HAVING n_male >= 10 AND n_female >= 10
