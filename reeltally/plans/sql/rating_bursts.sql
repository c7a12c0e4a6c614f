WITH days AS (
  SELECT movie_id, (DATE '1970-01-01' + (ts // 86400)::INTEGER) AS day,
         count(*) AS n_ratings, avg(rating) AS mean
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts > 0 AND ts < 4294967296
  GROUP BY 1, 2
)
SELECT a.movie_id, a.day, a.n_ratings, coalesce(sum(b.n_ratings), 0)::BIGINT AS n_before, a.mean
FROM days a LEFT JOIN days b ON b.movie_id = a.movie_id AND b.day BETWEEN a.day - 28 AND a.day - 1
WHERE a.n_ratings >= 10 GROUP BY 1, 2, 3, 5 HAVING 28 * a.n_ratings > 5 * n_before
