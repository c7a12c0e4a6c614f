WITH current_movies AS (
  SELECT * FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), exported AS (
  SELECT f[1]::BIGINT AS movie_id, f[2] AS title, f[3] AS genres
  FROM (SELECT line_no, string_split(line, '::') AS f FROM movie_lines)
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]{1,18}')
  QUALIFY row_number() OVER (PARTITION BY f[1]::BIGINT ORDER BY line_no DESC) = 1
)
SELECT coalesce(o.movie_id, n.movie_id) AS movie_id,
       CASE WHEN o.movie_id IS NULL THEN 'added' WHEN n.movie_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.title AS old_title, o.genres AS old_genres, n.title AS new_title, n.genres AS new_genres
FROM current_movies o FULL JOIN exported n ON o.movie_id = n.movie_id
WHERE o.movie_id IS DISTINCT FROM n.movie_id OR o.title IS DISTINCT FROM n.title
   OR o.genres IS DISTINCT FROM n.genres
