WITH votes AS (
  SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
)
SELECT movie_id, count(*) AS n_voters, avg(rating) AS mean FROM votes GROUP BY 1
