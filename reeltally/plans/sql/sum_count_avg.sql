SELECT movie_id, sum(rating) AS total, count(*) AS n_ratings, total / n_ratings AS mean,
       printf('%.2f', mean) AS mean_text
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1
