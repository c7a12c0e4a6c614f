WITH marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800, true) AS opens
  FROM ratings WHERE user_id IS NOT NULL AND ts > 0 AND ts < 4294967296
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_ratings, avg(rating) AS mean
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts) AS sitting FROM marked)
GROUP BY user_id, sitting
