WITH current_movies AS (
  SELECT * FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)
SELECT user_id, movie_id, rating, nullif(regexp_replace(title, '[\t\r\n]', ' ', 'g'), '') AS title
FROM ratings JOIN current_movies USING (movie_id)
