WITH cells(table_name, column_name, value, plausible) AS (
  SELECT 'users', 'user_id', user_id::VARCHAR, user_id > 0 FROM users
  UNION ALL SELECT 'users', 'gender', gender, gender IN ('M', 'F') FROM users
  UNION ALL SELECT 'users', 'age', age::VARCHAR, age BETWEEN 1 AND 120 FROM users
  UNION ALL SELECT 'users', 'occupation', occupation::VARCHAR, occupation BETWEEN 0 AND 20
            FROM users
  UNION ALL SELECT 'users', 'zip', zip, regexp_full_match(zip, '[0-9]{5}(-[0-9]{4})?') FROM users
  UNION ALL SELECT 'movies', 'movie_id', movie_id::VARCHAR, movie_id > 0 FROM movies
  UNION ALL SELECT 'movies', 'title', title, title <> '' FROM movies
  UNION ALL SELECT 'movies', 'genres', genres, NOT contains('|' || genres || '|', '||') FROM movies
  UNION ALL SELECT 'ratings', 'user_id', user_id::VARCHAR, user_id > 0 FROM ratings
  UNION ALL SELECT 'ratings', 'movie_id', movie_id::VARCHAR, movie_id > 0 FROM ratings
  UNION ALL SELECT 'ratings', 'rating', (rating + 0.0)::VARCHAR, rating BETWEEN 1 AND 5 FROM ratings
  UNION ALL SELECT 'ratings', 'ts', ts::VARCHAR, ts > 0 AND ts < 4294967296 FROM ratings
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct, count(*) FILTER (NOT plausible) AS n_implausible
FROM cells GROUP BY 1, 2
