WITH RECURSIVE links AS (
  SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
), peeled(step, user_id, movie_id, settled) AS (
  SELECT 0, user_id, movie_id, false FROM links
  UNION ALL
  SELECT step + 1, user_id, movie_id, bool_and(keep) OVER ()
  FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id),
                        count(*) OVER (PARTITION BY movie_id)) >= 5 AS keep
        FROM peeled WHERE NOT settled)
  QUALIFY keep
)
SELECT 'user' AS kind, user_id AS id, count(*) AS degree FROM peeled WHERE settled GROUP BY 2
UNION ALL
SELECT 'movie', movie_id, count(*) FROM peeled WHERE settled GROUP BY 2
