SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1
