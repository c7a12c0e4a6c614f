SELECT user_id, movie_id, rating, ts,
       count(*) OVER movie AS movie_n, avg(rating) OVER movie AS movie_mean,
       count(*) OVER rater AS user_n, avg(rating) OVER rater AS user_mean
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
  AND ts > 0 AND ts < 4294967296
WINDOW movie AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       rater AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
