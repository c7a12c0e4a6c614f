SELECT movie_id, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1 QUALIFY rank <= 10
