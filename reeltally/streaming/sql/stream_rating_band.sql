WITH band_movies AS (
  SELECT * FROM movies WHERE contains(genres, 'Action') OR contains(genres, 'Drama')
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)
SELECT movie_id, title, genres, count(*) AS n_ratings, sum(rating) / count(*) AS mean
FROM ratings JOIN band_movies USING (movie_id)
WHERE rating IS NOT NULL AND user_id IN (SELECT user_id FROM users WHERE gender = 'M')
GROUP BY 1, 2, 3 HAVING mean BETWEEN 4.4::DOUBLE AND 4.7::DOUBLE
