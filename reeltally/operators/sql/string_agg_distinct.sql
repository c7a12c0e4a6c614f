SELECT string_agg(DISTINCT genre, ',' ORDER BY genre) AS genres
FROM (SELECT unnest(string_split(rtrim(genres, '|'), '|')) AS genre
      FROM movies WHERE rtrim(genres, '|') <> '')
HAVING count(*) > 0
