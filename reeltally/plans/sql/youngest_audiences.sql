WITH current_users AS (
  SELECT * FROM users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
), current_movies AS (
  SELECT * FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), links AS (
  SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)
SELECT movie_id, title, count(*) AS n_raters, sum(age)::DOUBLE / count(*) AS avg_age
FROM links JOIN current_users USING (user_id) LEFT JOIN current_movies USING (movie_id)
WHERE age IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10 ORDER BY avg_age, movie_id LIMIT 105
