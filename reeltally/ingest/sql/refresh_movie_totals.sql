WITH current_users AS (
  SELECT * FROM users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
)
SELECT movie_id, CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'other' END AS gender,
       count(*) AS n_ratings, sum(rating) AS total, sum(rating) / count(*) AS mean,
       max(load_date) AS last_load_date
FROM ratings LEFT JOIN current_users USING (user_id)
WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2
