WITH current_movies AS (
  SELECT * FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), movie_genres AS (
  SELECT DISTINCT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM current_movies)
  WHERE genre <> ''
), scored AS (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS n_all FROM ratings
  WHERE user_id IS NOT NULL AND rating IS NOT NULL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre)::INTEGER AS position,
       genre, count(*) AS n_ratings, avg(rating) AS mean, count(*) / any_value(n_all) AS share
FROM scored JOIN movie_genres USING (movie_id) GROUP BY user_id, genre QUALIFY position <= 3
