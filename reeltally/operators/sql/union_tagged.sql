SELECT tag, user_id, movie_id, gender, age, occupation, zip, title, genres, rating, ts
FROM (SELECT 'U' AS tag, * FROM users
      UNION ALL BY NAME SELECT 'M' AS tag, * FROM movies
      UNION ALL BY NAME SELECT 'R' AS tag, * FROM ratings)
