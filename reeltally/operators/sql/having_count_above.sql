SELECT movie_id, count(*) AS n FROM ratings GROUP BY 1 HAVING count(*) > 35
