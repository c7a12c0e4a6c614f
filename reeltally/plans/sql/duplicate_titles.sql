WITH current_movies AS (
  SELECT * FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), named AS (
  SELECT movie_id, title,
         translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
         trim(regexp_replace(lowered, ' +', ' ', 'g'), ' ') AS tidy,
         regexp_replace(tidy, '(?s)^(.*), the (\([0-9]{4}\))$', 'the \1 \2') AS name
  FROM current_movies
)
SELECT movie_id, title, min(movie_id) OVER same AS main_id, coalesce(n, 0) AS n_ratings,
       sum(coalesce(n, 0)) OVER same::BIGINT AS group_ratings
FROM named LEFT JOIN (SELECT movie_id, count(*) AS n FROM ratings GROUP BY 1) USING (movie_id)
WHERE name <> '' WINDOW same AS (PARTITION BY name) QUALIFY count(*) OVER same > 1
