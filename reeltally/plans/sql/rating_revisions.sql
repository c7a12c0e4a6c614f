WITH standing AS (
  SELECT user_id, movie_id, ts, max(rating) AS rating FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts > 0 AND ts < 4294967296
  GROUP BY 1, 2, 3
), changes AS (
  SELECT * FROM standing
  QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY ts)
)
SELECT user_id, movie_id, row_number() OVER pair::INTEGER AS version, rating, ts AS valid_from,
       lead(ts) OVER pair AS valid_to
FROM changes WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY ts)
