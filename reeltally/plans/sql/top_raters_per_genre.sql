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
), counts AS (
  SELECT genre, user_id, count(*) AS n_ratings
  FROM ratings JOIN movie_genres USING (movie_id) WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT genre, user_id, n_ratings,
       rank() OVER (PARTITION BY genre ORDER BY n_ratings DESC) AS rank, age, gender
FROM counts LEFT JOIN current_users USING (user_id) QUALIFY rank <= 10
