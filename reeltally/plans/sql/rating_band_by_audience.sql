WITH current_users AS (
  SELECT * FROM users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
), band_movies AS (
  SELECT * FROM movies WHERE contains(genres, 'Action') OR contains(genres, 'Drama')
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)
SELECT gender, age // 10 * 10 AS age_decade, movie_id, title, count(*) AS n_ratings,
       sum(rating) / count(*) AS mean
FROM ratings JOIN current_users USING (user_id) JOIN band_movies USING (movie_id)
WHERE gender IN ('M', 'F') AND age >= 0 AND rating IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING mean BETWEEN 4.4::DOUBLE AND 4.7::DOUBLE
