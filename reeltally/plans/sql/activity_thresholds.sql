WITH counts AS (SELECT count(*) AS n FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT n_ratings, n_users,
       (SELECT count(*) FROM counts WHERE n > n_ratings) AS users_above,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM counts WHERE n > n_ratings) AS ratings_above
FROM (SELECT n AS n_ratings, count(*) AS n_users FROM counts GROUP BY 1)
