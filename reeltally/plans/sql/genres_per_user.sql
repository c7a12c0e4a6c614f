WITH current_movies AS (
  SELECT * FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), movie_genres AS (
  SELECT DISTINCT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM current_movies)
  WHERE genre <> ''
)
SELECT user_id, count(DISTINCT genre) AS n_genres,
       string_agg(DISTINCT genre, ',' ORDER BY genre) AS genres
FROM ratings JOIN movie_genres USING (movie_id) WHERE user_id IS NOT NULL GROUP BY 1
