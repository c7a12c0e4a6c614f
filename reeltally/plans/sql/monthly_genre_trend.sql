WITH current_movies AS (
  SELECT * FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), movie_genres AS (
  SELECT DISTINCT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM current_movies)
  WHERE genre <> ''
), months AS (
  SELECT genre, date_trunc('month', (DATE '1970-01-01' + (ts // 86400)::INTEGER))::DATE AS month,
         count(*) AS n, sum(rating) AS total
  FROM ratings JOIN movie_genres USING (movie_id)
  WHERE rating IS NOT NULL AND ts > 0 AND ts < 4294967296 GROUP BY 1, 2
)
SELECT a.genre, a.month, a.n AS n_ratings, a.total / a.n AS mean,
       (a.total + coalesce(b.total, 0) + coalesce(c.total, 0))
         / (a.n + coalesce(b.n, 0) + coalesce(c.n, 0)) AS mean_3m,
       a.n - coalesce(b.n, 0) AS n_change
FROM months a
LEFT JOIN months b ON b.genre = a.genre AND b.month = a.month - INTERVAL 1 MONTH
LEFT JOIN months c ON c.genre = a.genre AND c.month = a.month - INTERVAL 2 MONTH
