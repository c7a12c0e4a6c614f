WITH current_users AS (
  SELECT * FROM users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
), current_movies AS (
  SELECT * FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), movie_genres AS (
  SELECT DISTINCT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM current_movies)
  WHERE genre <> ''
)
SELECT genre, count(*) AS n_ages, quantile_disc(age, 0.1) AS p10, quantile_disc(age, 0.5) AS p50,
       quantile_disc(age, 0.9) AS p90
FROM ratings JOIN current_users USING (user_id) JOIN movie_genres USING (movie_id)
WHERE age IS NOT NULL GROUP BY 1
