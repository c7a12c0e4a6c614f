WITH matching AS (
  SELECT rtrim(f[3], '|') AS genres FROM (SELECT string_split(line, '::') AS f FROM movie_lines)
  WHERE len(f) >= 3 AND contains(
    'Copper Velmouth (1994),Quorlhaven: Second Crossing (1987);Zorvane Ascendant (2020)', f[2])
)
SELECT string_agg(DISTINCT genre, ',' ORDER BY genre) AS genres
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM matching WHERE genres <> '')
HAVING count(*) > 0
