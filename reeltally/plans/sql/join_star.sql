WITH band_movies AS (
  SELECT * FROM movies WHERE contains(genres, 'Action') OR contains(genres, 'Drama')
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)
SELECT user_id, movie_id, rating, title, genres FROM ratings JOIN band_movies USING (movie_id)
WHERE user_id IN (SELECT user_id FROM users WHERE gender = 'M')
