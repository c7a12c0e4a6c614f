WITH current_movies AS (
  SELECT * FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), movie_genres AS (
  SELECT DISTINCT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM current_movies)
  WHERE genre <> ''
), dated AS (
  SELECT *, CASE WHEN ts > 0 AND ts < 4294967296
                 THEN (DATE '1970-01-01' + (ts // 86400)::INTEGER) END AS day
  FROM ratings WHERE rating IS NOT NULL
)
SELECT genre, window_start, count(*) AS n_ratings, avg(rating) AS mean
FROM (SELECT genre, rating, day - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM dated JOIN movie_genres USING (movie_id) WHERE load_date - day BETWEEN 0 AND 7)
GROUP BY 1, 2
