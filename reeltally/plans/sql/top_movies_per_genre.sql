WITH current_movies AS (
  SELECT * FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), movie_genres AS (
  SELECT DISTINCT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM current_movies)
  WHERE genre <> ''
), counted AS (
  SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
), scores AS (
  SELECT movie_id, count(*) AS n_ratings,
         (sum(rating) + 25 * (SELECT sum(rating) / count(*) FROM counted))
           / (count(*) + 25) AS score
  FROM counted GROUP BY 1
)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id)::INTEGER AS position,
       movie_id, title, n_ratings, score
FROM scores JOIN current_movies USING (movie_id) JOIN movie_genres USING (movie_id)
QUALIFY position <= 10
