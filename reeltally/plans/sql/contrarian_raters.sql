WITH compared AS (
  SELECT user_id, rating,
         (sum(rating) OVER movie - sum(rating) OVER own)
           / nullif(count(*) OVER movie - count(*) OVER own, 0) AS consensus
  FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
  WINDOW movie AS (PARTITION BY movie_id), own AS (PARTITION BY movie_id, user_id)
)
SELECT user_id, count(*) AS n_compared, avg(rating) AS own_mean, avg(consensus) AS others_mean,
       avg(abs(rating - consensus)) AS distance
FROM compared WHERE consensus IS NOT NULL GROUP BY 1 HAVING count(*) > 50
