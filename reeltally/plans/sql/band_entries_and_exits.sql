WITH band_movies AS (
  SELECT * FROM movies WHERE contains(genres, 'Action') OR contains(genres, 'Drama')
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), votes AS (
  SELECT movie_id, rating, date_trunc('month', load_date)::DATE AS month
  FROM ratings JOIN band_movies USING (movie_id)
  WHERE rating IS NOT NULL AND user_id IN (SELECT user_id FROM users WHERE gender = 'M')
), states AS (
  SELECT m.movie_id, m.month, count(*) AS n_ratings, sum(rating) / count(*) AS mean,
         mean BETWEEN 4.4::DOUBLE AND 4.7::DOUBLE AS inside
  FROM (SELECT DISTINCT movie_id, month FROM votes) m
  JOIN votes v ON v.movie_id = m.movie_id AND v.month <= m.month GROUP BY 1, 2
)
SELECT movie_id, month, CASE WHEN inside THEN 'entered' ELSE 'left' END AS event, n_ratings, mean
FROM states QUALIFY inside <> lag(inside, 1, false) OVER (PARTITION BY movie_id ORDER BY month)
