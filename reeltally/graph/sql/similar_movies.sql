WITH links AS (
  SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM links
), pairs AS (
  SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_shared,
         count(*) / (a.n + b.n - count(*)) AS similarity
  FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id, a.n, b.n HAVING count(*) >= 5
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_id)::INTEGER
         AS position,
       other_id, n_shared, similarity
FROM pairs QUALIFY position <= 10
