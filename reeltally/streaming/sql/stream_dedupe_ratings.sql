SELECT user_id, movie_id, rating, ts, min(load_date) AS first_load_date
FROM ratings GROUP BY 1, 2, 3, 4
