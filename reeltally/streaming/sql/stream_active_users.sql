SELECT user_id, count(*) AS n_ratings, list(load_date ORDER BY load_date)[51] AS crossed_on
FROM ratings WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 50
