SELECT movie_id, count(*) AS n_ratings, quantile_cont(rating, 0.25) AS q1,
       quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3,
       first(rating ORDER BY times DESC, rating) AS mode, stddev_samp(rating) AS stddev
FROM (SELECT *, count(*) OVER (PARTITION BY movie_id, rating) AS times
      FROM ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 1 AND 5)
GROUP BY 1
