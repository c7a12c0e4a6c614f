WITH current_users AS (
  SELECT * FROM users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
), current_movies AS (
  SELECT * FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), movie_genres AS (
  SELECT DISTINCT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM current_movies)
  WHERE genre <> ''
), described AS (
  SELECT user_id, movie_id, rating,
         CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'other' END AS sex,
         CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'under 18'
              WHEN age <= 34 THEN '18-34' WHEN age <= 54 THEN '35-54' ELSE '55+' END AS band
  FROM ratings LEFT JOIN current_users USING (user_id)
  WHERE user_id IS NOT NULL AND rating IS NOT NULL
)
SELECT coalesce(sex, '') AS gender, coalesce(band, '') AS age_band, genre, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean
FROM (SELECT * FROM described JOIN movie_genres USING (movie_id)
      UNION ALL SELECT *, '' FROM described)
GROUP BY genre, CUBE (sex, band)
