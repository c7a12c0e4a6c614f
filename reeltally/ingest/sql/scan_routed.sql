WITH files AS (
  SELECT file_path, count(*) FILTER (line <> '') AS n_lines, count(*) FILTER (line = '') AS n_empty
  FROM (FROM user_lines UNION ALL FROM movie_lines UNION ALL FROM rating_lines) GROUP BY 1
)
SELECT file_path, coalesce(name, 'ignored') AS route, n_lines, n_empty
FROM files LEFT JOIN (VALUES ('users'), ('movies'), ('ratings')) AS routes(name)
  ON contains(string_split(file_path, '/')[-1], name || '.dat')
