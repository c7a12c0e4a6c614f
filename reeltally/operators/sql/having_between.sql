SELECT movie_id, count(rating) AS n, sum(rating) / count(rating) AS mean FROM ratings
GROUP BY 1 HAVING mean BETWEEN 4.4::DOUBLE AND 4.7::DOUBLE
