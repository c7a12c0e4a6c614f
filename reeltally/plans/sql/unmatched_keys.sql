SELECT * FROM (
  SELECT 'unknown_user' AS problem, user_id AS id, count(*) AS n_rows
  FROM ratings ANTI JOIN users USING (user_id) GROUP BY 2
  UNION ALL
  SELECT 'unknown_movie', movie_id, count(*)
  FROM ratings ANTI JOIN movies USING (movie_id) GROUP BY 2
  UNION ALL
  SELECT 'idle_user', user_id, count(*)
  FROM users ANTI JOIN ratings USING (user_id) GROUP BY 2
  UNION ALL
  SELECT 'unrated_movie', movie_id, count(*)
  FROM movies ANTI JOIN ratings USING (movie_id) GROUP BY 2
) WHERE id IS NOT NULL
