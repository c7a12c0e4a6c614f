WITH current_movies AS (
  SELECT * FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), dated AS (
  SELECT movie_id, regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS digits FROM current_movies
), totals AS (
  SELECT movie_id, digits, count(rating) AS n, sum(rating) AS total
  FROM dated LEFT JOIN ratings USING (movie_id) WHERE digits <> '' GROUP BY 1, 2
)
SELECT digits::INTEGER AS release_year, count(*) AS n_movies, sum(n)::BIGINT AS n_ratings,
       sum(total) / sum(n) AS mean,
       first(movie_id ORDER BY n DESC, movie_id) FILTER (n > 0) AS most_rated_id
FROM totals GROUP BY 1
