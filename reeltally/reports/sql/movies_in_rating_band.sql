WITH lines AS (
  SELECT input, line_no, string_split(file_path, '/')[-1] AS name, string_split(line, '::') AS f
  FROM (SELECT 1 AS input, * FROM user_lines
        UNION ALL SELECT 2, * FROM movie_lines
        UNION ALL SELECT 3, * FROM rating_lines)
), men AS (
  SELECT f[1] AS user_id FROM lines WHERE contains(name, 'users.dat') AND f[2] = 'M'
), films AS (
  SELECT f[1] AS movie_id, f[2] AS title, f[3] AS genres FROM lines
  WHERE contains(name, 'movies.dat') AND (contains(f[3], 'Action') OR contains(f[3], 'Drama'))
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY input DESC, line_no DESC) = 1
), means AS (
  SELECT f[2] AS movie_id, sum(f[3]::DOUBLE) / count(*) AS mean FROM lines
  WHERE contains(name, 'ratings.dat') AND regexp_full_match(f[3], '[+-]?[0-9]{1,18}([.][0-9]+)?')
    AND f[1] IN (SELECT user_id FROM men)
  GROUP BY 1
)
SELECT movie_id, title, genres, printf('%.2f', mean) AS avg_rating,
       row_number() OVER (ORDER BY movie_id || 'M') AS position
FROM means JOIN films USING (movie_id) WHERE mean BETWEEN 4.4::DOUBLE AND 4.7::DOUBLE
